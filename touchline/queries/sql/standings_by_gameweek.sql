WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY gameweek ORDER BY total_points DESC) AS pos,
           total_points - max(total_points) OVER (PARTITION BY gameweek) AS behind
    FROM (SELECT manager_id, gameweek, max(total_points) AS total_points
          FROM manager_history WHERE gameweek >= 1 GROUP BY ALL)
)
SELECT r.*, earlier.pos - r.pos AS movement
FROM ranked r LEFT JOIN ranked earlier
    ON earlier.manager_id = r.manager_id AND earlier.gameweek = r.gameweek - 1
