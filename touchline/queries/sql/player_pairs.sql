-- uses: holdings
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY player_id) AS holders FROM holdings
)
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS squads,
       a.holders AS squads_a, b.holders AS squads_b, squads * n / (a.holders * b.holders) AS lift
FROM held a JOIN held b USING (manager_id, gameweek),
     (SELECT count(DISTINCT (manager_id, gameweek)) AS n FROM holdings)
WHERE a.player_id < b.player_id
GROUP BY a.player_id, b.player_id, a.holders, b.holders, n
HAVING squads >= 2 AND squads * 1000 >= n
