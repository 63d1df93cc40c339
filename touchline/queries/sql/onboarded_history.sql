-- given: league_member = onboarded_members
-- uses: sync_history
SELECT * FROM sync_history
