-- uses: named_managers, current_managers
WITH RECURSIVE named AS (
    SELECT DISTINCT request_id, league_id
    FROM named_managers JOIN current_managers USING (manager_id)
), connected(league_id, other) AS (
    SELECT DISTINCT league_id, league_id FROM current_managers
    UNION
    SELECT c.league_id, b.league_id
    FROM connected c JOIN named a ON a.league_id = c.other JOIN named b USING (request_id)
)
SELECT c.league_id, min(other) AS cluster_id, count(DISTINCT other) AS leagues, count(*) AS managers
FROM connected c JOIN current_managers m ON m.league_id = c.other
GROUP BY ALL
