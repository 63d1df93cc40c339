-- uses: settled_history, flatten_history, season_calendar
WITH admitted AS (
    SELECT f.*
    FROM flatten_history f SEMI JOIN league_member USING (manager_id)
    LEFT JOIN settled_history s USING (manager_id, gameweek), season_calendar
    WHERE in_progress OR NOT EXISTS (FROM settled_history)
       OR (s.points IS NULL AND f.gameweek BETWEEN 1 AND gap_horizon)
)
SELECT a.*, CASE WHEN s.points IS NULL THEN 'inserted' WHEN a = s THEN 'kept'
                 ELSE 'updated' END AS action
FROM admitted a
LEFT JOIN settled_history s ON a.manager_id = s.manager_id AND a.gameweek = s.gameweek
UNION ALL
SELECT *, 'kept' FROM settled_history ANTI JOIN admitted USING (manager_id, gameweek)
