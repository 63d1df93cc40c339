-- uses: league_scores
WITH RECURSIVE games AS (
    SELECT s.manager_id, dense_rank() OVER (ORDER BY gameweek) AS turn, count(*) AS opponents,
           avg((sign(s.points - o.points) + 1) / 2) AS actual
    FROM league_scores s JOIN league_scores o USING (league_id, gameweek)
    WHERE s.manager_id <> o.manager_id
    GROUP BY s.manager_id, gameweek
), rated(turn, manager_id, league_id, rounds, rating) AS (
    SELECT DISTINCT 0, manager_id, league_id, 0::BIGINT, 1500::DOUBLE FROM league_scores
    UNION ALL
    SELECT r.turn + 1, r.manager_id, league_id, rounds + (actual IS NOT NULL)::INT,
           rating + coalesce(32 * (actual - 1 / (1 + 10 ^ (((
               sum(rating) FILTER (actual IS NOT NULL) OVER (PARTITION BY league_id) - rating
           ) / opponents - rating) / 400))), 0)
    FROM rated r LEFT JOIN games g ON g.manager_id = r.manager_id AND g.turn = r.turn + 1
    WHERE r.turn < (SELECT max(turn) FROM games)
)
SELECT * EXCLUDE (turn) FROM rated QUALIFY turn = max(turn) OVER ()
