-- uses: flatten_history, missing_gameweeks
SELECT * FROM flatten_history SEMI JOIN missing_gameweeks USING (manager_id, gameweek)
