-- uses: response_verdicts
SELECT resource, seq, manager_id, league_id, gameweek, fetched_at,
       count(*) OVER request AS versions, strlen(body) AS body_bytes
FROM response_verdicts
WHERE reason IS NULL
WINDOW request AS (PARTITION BY resource, manager_id, league_id, gameweek)
QUALIFY row_number() OVER (request ORDER BY fetched_at DESC, seq DESC) = 1
