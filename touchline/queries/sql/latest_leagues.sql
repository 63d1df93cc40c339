-- uses: good_leagues
SELECT * FROM good_leagues
QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, seq DESC) = 1
