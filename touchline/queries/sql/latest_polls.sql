-- uses: good_polls
SELECT * FROM good_polls
QUALIFY row_number() OVER (PARTITION BY gameweek ORDER BY fetched_at DESC, seq DESC) = 1
