-- uses: manager_ids, load_managers, sync_history, load_player_allocation, load_player_stats
SELECT manager_id, league_id, league_name, pts,
       coalesce(weeks, 0) AS history_weeks, coalesce(scored, 0)::BIGINT AS history_points,
       coalesce(picked, 0) AS picks, coalesce(earned, 0)::BIGINT AS squad_points
FROM manager_ids
LEFT JOIN load_managers USING (manager_id)
LEFT JOIN (SELECT manager_id, count(*) AS weeks, sum(points) AS scored
           FROM sync_history GROUP BY ALL) USING (manager_id)
LEFT JOIN (SELECT manager_id, count(*) AS picked
           FROM load_player_allocation GROUP BY ALL) USING (manager_id)
LEFT JOIN (SELECT manager_id, sum(total_points) AS earned
           FROM load_player_allocation JOIN load_player_stats USING (player_id, gameweek)
           GROUP BY ALL) USING (manager_id)
