-- uses: decoded_entries
SELECT * FROM decoded_entries WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY manager_id ORDER BY fetched_at DESC, seq DESC) = 1
