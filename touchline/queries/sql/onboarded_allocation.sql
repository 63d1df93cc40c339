-- uses: newcomers, onboarded_members, flatten_picks, season_calendar
SELECT * FROM player_allocation WHERE NOT EXISTS (FROM newcomers)
UNION ALL
SELECT * FROM flatten_picks SEMI JOIN onboarded_members USING (manager_id)
WHERE EXISTS (FROM newcomers) AND gameweek BETWEEN 1 AND (SELECT load_horizon FROM season_calendar)
