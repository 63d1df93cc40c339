-- uses: league_scores
SELECT s.manager_id, league_id, count(DISTINCT gameweek) AS weeks,
       count(*) FILTER (s.points > o.points) AS wins,
       count(*) FILTER (s.points = o.points AND s.manager_id <> o.manager_id) AS draws,
       count(*) FILTER (s.points < o.points) AS losses
FROM league_scores s JOIN league_scores o USING (league_id, gameweek)
GROUP BY ALL
