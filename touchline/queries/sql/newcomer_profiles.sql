-- given: league = onboarded_league, league_member = newcomers
-- uses: load_managers
SELECT * FROM load_managers
