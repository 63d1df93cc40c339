-- uses: combined_standings
SELECT row_number() OVER (ORDER BY league_name NULLS FIRST, pts DESC, gw_points, manager_id)
           AS display_rank, *
FROM combined_standings
