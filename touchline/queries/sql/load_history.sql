-- uses: flatten_history
SELECT * FROM flatten_history SEMI JOIN league_member USING (manager_id)
