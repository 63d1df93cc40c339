-- uses: combined_standings
SELECT row_number() OVER (ORDER BY goals_scored DESC, pts DESC, gw_points, manager_id)
           AS display_rank, *
FROM combined_standings
QUALIFY display_rank BETWEEN 11 AND 20
