-- uses: decoded_live
SELECT seq, gameweek, doc FROM decoded_live WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY gameweek ORDER BY fetched_at DESC, seq DESC) = 1
