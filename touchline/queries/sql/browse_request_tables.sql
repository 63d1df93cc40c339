-- uses: league_standings
SELECT request_id, (row_number() OVER sorted + 9) // 10 AS page,
       row_number() OVER sorted AS display_rank, count(*) OVER (PARTITION BY request_id) AS hits,
       * EXCLUDE (request_id, cells)
FROM (SELECT count(*) OVER (PARTITION BY request_id) AS table_rows, *,
             [league_name, team_name, manager, avg_gw::VARCHAR] || [gw_points, pts, dif, minutes,
                 goals_scored, assists, clean_sheets, best_gw, worst_gw]::VARCHAR[] AS cells
      FROM league_standings)
WHERE list_bool_or([contains(lower(cell), 'or') FOR cell IN cells])
  AND list_bool_or([contains(lower(cell), '9') FOR cell IN cells])
WINDOW sorted AS (PARTITION BY request_id ORDER BY avg_gw DESC, pts DESC, gw_points, manager_id)
