-- uses: combined_standings
SELECT row_number() OVER (ORDER BY league_name NULLS FIRST, pts DESC, gw_points, manager_id)
           AS display_rank, * EXCLUDE (cells)
FROM (SELECT *, [league_name, team_name, manager, avg_gw::VARCHAR] || [gw_points, pts, dif, minutes,
                 goals_scored, assists, clean_sheets, best_gw, worst_gw]::VARCHAR[] AS cells
      FROM combined_standings)
WHERE list_bool_or([contains(lower(cell), 'ov') FOR cell IN cells])
  AND list_bool_or([contains(lower(cell), '7') FOR cell IN cells])
