-- uses: combined_standings, named_managers, latest_entries
SELECT request_id, s.* REPLACE (coalesce(pts - lag(pts) OVER request, 0) AS dif)
FROM (SELECT DISTINCT request_id, league_id
      FROM named_managers JOIN latest_entries USING (manager_id))
JOIN combined_standings s USING (league_id)
WINDOW request AS (PARTITION BY request_id ORDER BY pts DESC, gw_points, manager_id)
QUALIFY league_name IS NOT NULL AND team_name IS NOT NULL AND manager IS NOT NULL
