-- uses: gameweek_form
SELECT manager_id, league_id, league_name, upper(team_name) AS team_name,
       upper(first_name || ' ' || substring(last_name, 1, 1)) AS manager,
       gw_points, pts, best_gw, worst_gw, avg_gw
FROM manager m JOIN gameweek_form USING (manager_id)
WHERE manager_id IN (SELECT manager_id FROM manager_history
                     WHERE gameweek = (SELECT max(gameweek) FROM manager_history))
QUALIFY row_number() OVER (
    PARTITION BY manager_id
    ORDER BY pts DESC, gw_points DESC, league_id DESC, league_name DESC NULLS LAST,
             m.team_name DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST) = 1
