-- uses: flatten_player_stats, season_calendar
SELECT * FROM flatten_player_stats
WHERE gameweek BETWEEN 1 AND (SELECT load_horizon FROM season_calendar)
