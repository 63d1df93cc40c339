-- given: manager = onboarded_profiles, manager_history = onboarded_history
-- given: player_allocation = onboarded_allocation
-- uses: league_standings
SELECT * FROM league_standings
