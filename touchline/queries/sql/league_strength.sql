-- uses: current_managers
SELECT *, rank() OVER (ORDER BY mean_pts DESC) AS strength_pos
FROM (SELECT league_id,
             coalesce((SELECT max(league_name) FROM league l WHERE l.league_id = m.league_id), '')
                 AS league_name,
             count(*) AS managers, max(pts) AS top_pts,
             (round(1000 * sum(pts) / count(*)) / 1000)::DECIMAL(13, 3) AS mean_pts,
             median(pts)::DECIMAL(13, 3) AS median_pts
      FROM current_managers m GROUP BY league_id)
