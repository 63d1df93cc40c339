-- uses: load_history, settled_history
SELECT * FROM load_history
UNION ALL
SELECT * FROM settled_history ANTI JOIN load_history USING (manager_id, gameweek)
