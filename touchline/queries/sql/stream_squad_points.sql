-- uses: flatten_player_stats
SELECT manager_id, count(DISTINCT gameweek) AS weeks,
       sum(COLUMNS('^(minutes|goals_scored|assists|clean_sheets|total_points)$'))::BIGINT
FROM flatten_player_stats JOIN player_allocation USING (player_id, gameweek)
GROUP BY manager_id
