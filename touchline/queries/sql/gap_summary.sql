-- uses: season_calendar, managers_with_gaps, missing_gameweeks
SELECT gap_horizon,
       (SELECT count(DISTINCT manager_id) FROM manager_history) AS managers,
       (SELECT count(*) FROM managers_with_gaps) AS managers_with_gaps,
       EXISTS (FROM managers_with_gaps) AS has_gap,
       (SELECT count(DISTINCT manager_id)
        FROM missing_gameweeks ANTI JOIN managers_with_gaps USING (manager_id)) AS overlooked
FROM season_calendar
