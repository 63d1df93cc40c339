-- uses: scores, current_managers
SELECT manager_id, pts, count(points) AS weeks, sum(points)::BIGINT AS history_points,
       pts - history_points AS difference,
       CASE WHEN pts IS NULL THEN 'no_profile' WHEN history_points IS NULL THEN 'no_history'
            WHEN difference = 0 THEN 'equal' ELSE 'differs' END AS verdict
FROM current_managers FULL JOIN scores USING (manager_id)
GROUP BY manager_id, pts
