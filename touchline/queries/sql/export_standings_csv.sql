-- uses: combined_standings
SELECT ifnull(COLUMNS(* EXCLUDE (manager_id, league_id))::VARCHAR, '') FROM combined_standings
