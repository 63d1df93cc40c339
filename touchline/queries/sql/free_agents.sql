-- uses: holdings, current_managers
WITH held AS (
    SELECT league_id, player_id FROM holdings JOIN current_managers USING (manager_id)
    WHERE gameweek = (SELECT max(gameweek) FROM player_allocation)
)
SELECT league_id,
       row_number() OVER (PARTITION BY league_id ORDER BY season_points DESC, player_id) AS place,
       player_id, season_points
FROM (SELECT DISTINCT league_id FROM held)
CROSS JOIN (SELECT player_id, sum(total_points)::BIGINT AS season_points
            FROM player_stats GROUP BY ALL)
ANTI JOIN held USING (league_id, player_id)
QUALIFY place <= 5
