SELECT manager_id, pts, gw_points, league_id FROM manager
QUALIFY row_number() OVER (PARTITION BY manager_id ORDER BY (pts, gw_points, league_id) DESC) = 1
