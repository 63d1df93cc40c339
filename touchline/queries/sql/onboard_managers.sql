-- uses: newcomers, manager_snapshot, flatten_history, flatten_picks, season_calendar
SELECT manager_id, new_leagues, league_id, pts,
       (SELECT count(*) FROM flatten_history h WHERE h.manager_id = n.manager_id) AS history_weeks,
       (SELECT count(*) FROM flatten_picks p, season_calendar
        WHERE p.manager_id = n.manager_id AND gameweek BETWEEN 1 AND load_horizon) AS picks
FROM newcomers n LEFT JOIN manager_snapshot USING (manager_id)
