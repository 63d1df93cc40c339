-- uses: shown_history
SELECT * EXCLUDE (fetched_at) FROM shown_history
QUALIFY row_number() OVER (PARTITION BY manager_id, gameweek ORDER BY fetched_at DESC, seq DESC) = 1
