-- uses: manager_ids, combined_standings
SELECT manager_id,
       CASE WHEN manager_id NOT IN (SELECT manager_id FROM manager) THEN 'no_profile'
            WHEN last_gameweek IS NULL THEN 'no_history'
            WHEN last_gameweek < (SELECT max(gameweek) FROM manager_history) THEN 'not_current'
            WHEN manager_id NOT IN (SELECT manager_id FROM player_allocation) THEN 'no_picks'
            ELSE 'no_stats' END AS reason,
       last_gameweek
FROM manager_ids ANTI JOIN combined_standings USING (manager_id)
LEFT JOIN (SELECT manager_id, max(gameweek) AS last_gameweek FROM manager_history GROUP BY ALL)
    USING (manager_id)
