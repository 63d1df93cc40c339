-- uses: flatten_members
SELECT DISTINCT league_id, manager_id FROM flatten_members
