SELECT manager_id, gameweek, count(*) AS picks,
       count(DISTINCT player_id) FILTER (player_id <> 0) AS players,
       count(DISTINCT squad_position) FILTER (squad_position BETWEEN 1 AND 15) AS positions,
       count(*) FILTER (minutes IS NULL) AS unmatched
FROM player_allocation LEFT JOIN player_stats USING (player_id, gameweek)
GROUP BY ALL
HAVING picks <> 15 OR players <> 15 OR positions <> 15 OR unmatched > 0
