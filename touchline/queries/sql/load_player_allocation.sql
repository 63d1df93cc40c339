-- uses: flatten_picks, season_calendar
SELECT * FROM flatten_picks SEMI JOIN league_member USING (manager_id)
WHERE gameweek BETWEEN 1 AND (SELECT load_horizon FROM season_calendar)
