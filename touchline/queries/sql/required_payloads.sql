-- uses: manager_ids, season_calendar, latest_payloads
WITH weeks AS (
    SELECT unnest(range(1, load_horizon + 1)) AS gameweek FROM season_calendar
), needed AS (
    SELECT 'entry/' || manager_id || '/history' AS path, 'entry' AS resource, * FROM manager_ids
    UNION ALL BY NAME
    SELECT 'entry/' || manager_id || '/event/' || gameweek AS path, 'picks' AS resource, *
    FROM manager_ids, weeks
    UNION ALL BY NAME
    SELECT 'event/' || gameweek || '/live' AS path, 'live' AS resource, * FROM weeks
)
SELECT n.*, seq IS NOT NULL AS landed
FROM needed n LEFT JOIN latest_payloads p ON p.resource = n.resource
    AND p.manager_id IS NOT DISTINCT FROM n.manager_id
    AND p.gameweek IS NOT DISTINCT FROM n.gameweek
