-- uses: current_managers, load_managers
SELECT manager_id,
       CASE WHEN o.pts IS NULL THEN 'added' WHEN n.pts IS NULL THEN 'removed'
            ELSE 'changed' END AS action,
       o.pts AS old_pts, o.gw_points AS old_gw_points, o.league_id AS old_league_id,
       n.pts AS new_pts, n.gw_points AS new_gw_points, n.league_id AS new_league_id
FROM current_managers o FULL JOIN load_managers n USING (manager_id)
WHERE (o.pts, o.gw_points, o.league_id) IS DISTINCT FROM (n.pts, n.gw_points, n.league_id)
