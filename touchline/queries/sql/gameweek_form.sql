SELECT manager_id, count(*) AS history_rows, max(points) AS best_gw, min(points) AS worst_gw,
       (round(1000 * sum(points) / count(*)) / 1000)::DECIMAL(13, 3) AS avg_gw,
       row_number() OVER (ORDER BY max(points) DESC, manager_id) AS place
FROM manager_history
GROUP BY manager_id
