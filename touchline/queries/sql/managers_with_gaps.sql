-- uses: season_calendar
SELECT manager_id, count(*) AS history_rows, gap_horizon - count(*) AS shortfall,
       row_number() OVER (ORDER BY count(*), manager_id) AS place
FROM manager_history, season_calendar
GROUP BY manager_id, gap_horizon
HAVING count(*) < gap_horizon
