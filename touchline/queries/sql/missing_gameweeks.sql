-- uses: season_calendar
SELECT manager_id, gameweek
FROM league_member, (SELECT unnest(range(1, gap_horizon + 1)) AS gameweek FROM season_calendar)
EXCEPT
SELECT manager_id, gameweek FROM manager_history
