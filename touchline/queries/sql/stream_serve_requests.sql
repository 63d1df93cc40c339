-- uses: onboard_and_report, named_managers, resolve_leagues, latest_leagues
WITH statuses AS (
    SELECT request_id, if(bool_or(league_id IS NULL OR NOT (registered OR league_stored
        OR league_id IN (SELECT league_id FROM latest_leagues))), 'waiting', 'served') AS status
    FROM named_managers JOIN resolve_leagues USING (manager_id)
    GROUP BY request_id
), lines AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY pts DESC, gw_points, manager_id)
        AS line
    FROM onboard_and_report
)
SELECT request_id, coalesce(line, 0) AS line, coalesce(status, 'rejected') AS status,
       lines.* EXCLUDE (request_id, line)
FROM report_requests LEFT JOIN statuses USING (request_id) LEFT JOIN lines USING (request_id)
