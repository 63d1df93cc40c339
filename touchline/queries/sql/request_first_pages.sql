-- uses: league_standings
SELECT request_id, row_number() OVER request AS display_rank, * EXCLUDE (request_id)
FROM league_standings
WINDOW request AS (PARTITION BY request_id ORDER BY league_name, pts DESC, gw_points, manager_id)
QUALIFY display_rank <= 10
