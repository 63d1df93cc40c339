SELECT manager_id, gameweek, player_id, bool_or(squad_position BETWEEN 1 AND 11) AS starts,
       coalesce(max(total_points), 0) AS points
FROM player_allocation LEFT JOIN player_stats USING (player_id, gameweek)
WHERE player_id <> 0
GROUP BY ALL
