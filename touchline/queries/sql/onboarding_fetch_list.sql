-- uses: resolve_leagues, newcomers, season_calendar, response_verdicts
WITH needed AS (
    SELECT 'entry/' || manager_id || '/history' AS path, 'entry' AS resource, manager_id
    FROM (SELECT manager_id FROM resolve_leagues UNION SELECT manager_id FROM newcomers)
    UNION BY NAME
    SELECT 'league/' || league_id || '/details' AS path, 'league' AS resource, league_id
    FROM resolve_leagues WHERE NOT registered AND league_id IS NOT NULL
    UNION BY NAME
    SELECT 'entry/' || manager_id || '/event/' || gameweek AS path, 'picks' AS resource,
           manager_id, gameweek
    FROM newcomers, (SELECT unnest(range(1, load_horizon + 1)) AS gameweek FROM season_calendar)
)
SELECT n.*, count(DISTINCT seq) AS attempts, count(seq) FILTER (reason IS NULL) > 0 AS landed
FROM needed n LEFT JOIN response_verdicts r ON r.resource = n.resource
    AND r.manager_id IS NOT DISTINCT FROM n.manager_id
    AND r.league_id IS NOT DISTINCT FROM n.league_id
    AND r.gameweek IS NOT DISTINCT FROM n.gameweek
GROUP BY ALL
