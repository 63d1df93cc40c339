-- uses: reported_league_tables, league_tables, current_managers, latest_leagues
WITH reported AS (
    SELECT * FROM reported_league_tables WHERE manager_id <> 0
    QUALIFY row_number() OVER (PARTITION BY league_id, manager_id ORDER BY ordinal) = 1
), kept AS (
    SELECT m.*, league_pos FROM current_managers m JOIN league_tables USING (manager_id)
    WHERE m.league_id IN (SELECT league_id FROM latest_leagues)
)
SELECT league_id, manager_id,
       CASE WHEN total IS NULL THEN 'not_reported'
            WHEN manager_id NOT IN (SELECT manager_id FROM manager) THEN 'not_stored'
            WHEN pts IS NULL THEN 'other_league'
            WHEN total <> pts OR event_total <> gw_points THEN 'points'
            ELSE 'position' END AS verdict,
       league_rank AS reported_pos, league_pos AS stored_pos, total AS reported_pts,
       pts AS stored_pts, event_total AS reported_gw_points, gw_points AS stored_gw_points,
       total - pts AS difference
FROM reported FULL JOIN kept USING (league_id, manager_id)
WHERE (league_rank = league_pos AND total = pts AND event_total = gw_points) IS NOT TRUE
