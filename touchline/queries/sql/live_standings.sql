-- given: manager = load_managers, manager_history = history_during_play
-- given: player_allocation = load_player_allocation, player_stats = load_player_stats
-- uses: combined_standings
SELECT * FROM combined_standings
