-- uses: holdings
WITH earlier AS (
    SELECT manager_id, gameweek + 1 AS gameweek, player_id FROM holdings
), moves AS (
    SELECT manager_id, gameweek, player_id, 'in' AS direction
    FROM holdings SEMI JOIN earlier USING (manager_id, gameweek)
    ANTI JOIN earlier same USING (manager_id, gameweek, player_id)
    UNION ALL
    SELECT manager_id, gameweek, player_id, 'out'
    FROM earlier SEMI JOIN holdings USING (manager_id, gameweek)
    ANTI JOIN holdings same USING (manager_id, gameweek, player_id)
)
SELECT moves.*, coalesce(total_points, 0) AS points
FROM moves LEFT JOIN player_stats USING (player_id, gameweek)
