-- uses: league_scores
SELECT league_id, gameweek, manager_id, points,
       count(*) OVER (PARTITION BY league_id, gameweek, points) AS winners,
       points - (SELECT max(points) FROM league_scores o
                 WHERE o.league_id = s.league_id AND o.gameweek = s.gameweek
                   AND o.points < s.points) AS margin,
       points = max(points) OVER (PARTITION BY gameweek) AS overall_best
FROM league_scores s
QUALIFY points = max(points) OVER (PARTITION BY league_id, gameweek)
