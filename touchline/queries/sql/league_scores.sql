-- uses: scores, current_managers
SELECT scores.*, league_id FROM scores JOIN current_managers USING (manager_id)
