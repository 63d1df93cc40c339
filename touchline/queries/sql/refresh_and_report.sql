-- given: manager = load_managers, manager_history = sync_history
-- given: player_allocation = load_player_allocation, player_stats = load_player_stats
-- uses: combined_standings
SELECT * FROM combined_standings
