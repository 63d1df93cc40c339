-- uses: decoded_entries, latest_entries
SELECT manager_id, good.seq IS NOT NULL AS valid, good.league_id,
       fetched.reason IS NULL AS last_fetch_good
FROM decoded_entries fetched LEFT JOIN latest_entries good USING (manager_id)
QUALIFY row_number() OVER (
    PARTITION BY manager_id ORDER BY fetched.fetched_at DESC, fetched.seq DESC) = 1
