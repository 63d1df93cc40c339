SELECT * FROM player_stats WHERE player_id IN (SELECT player_id FROM player_allocation)
