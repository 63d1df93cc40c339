-- uses: holdings
WITH held AS (
    SELECT manager_id, player_id, count(*) OVER (PARTITION BY manager_id) AS players
    FROM holdings WHERE gameweek = (SELECT max(gameweek) FROM player_allocation)
    QUALIFY players >= 11
)
SELECT a.manager_id AS manager_a, b.manager_id AS manager_b, count(*) AS shared,
       shared / (a.players + b.players - shared) AS similarity
FROM held a JOIN held b USING (player_id)
WHERE a.manager_id < b.manager_id
GROUP BY a.manager_id, b.manager_id, a.players, b.players
HAVING similarity >= 0.75
