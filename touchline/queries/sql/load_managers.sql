-- uses: manager_snapshot
SELECT * FROM manager_snapshot SEMI JOIN league_member USING (manager_id)
