-- uses: good_picks
SELECT * FROM good_picks
QUALIFY row_number() OVER (PARTITION BY manager_id, gameweek ORDER BY fetched_at DESC, seq DESC) = 1
