-- uses: response_verdicts
SELECT resource, seq, manager_id, league_id, gameweek, fetched_at, status, reason
FROM response_verdicts
WHERE reason IS NOT NULL
