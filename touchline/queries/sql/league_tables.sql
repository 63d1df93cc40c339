-- uses: current_managers
SELECT manager_id, league_id, pts, count(*) OVER mates AS league_size,
       rank() OVER (mates ORDER BY pts DESC) AS league_pos,
       rank() OVER (ORDER BY pts DESC) AS overall_pos,
       pts - max(pts) OVER mates AS behind,
       coalesce(pts - lag(pts) OVER (mates ORDER BY pts DESC, gw_points, manager_id), 0) AS dif
FROM current_managers
WINDOW mates AS (PARTITION BY league_id)
