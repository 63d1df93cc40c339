SELECT a.*, minutes, goals_scored, assists, clean_sheets, total_points
FROM player_allocation a JOIN player_stats USING (player_id, gameweek)
