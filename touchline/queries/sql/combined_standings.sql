-- uses: active_managers, squad_totals
SELECT manager_id, league_id, pos, league_name, team_name, manager, gw_points, pts,
       coalesce(pts - lag(pts) OVER (ORDER BY pts DESC, gw_points, manager_id), 0) AS dif,
       minutes, goals_scored, assists, clean_sheets, best_gw, worst_gw, avg_gw
FROM (SELECT *, rank() OVER (ORDER BY pts DESC) AS pos FROM active_managers)
JOIN squad_totals USING (manager_id)
