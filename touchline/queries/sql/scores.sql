SELECT manager_id, gameweek, max(points) AS points
FROM manager_history WHERE gameweek >= 1 GROUP BY ALL
