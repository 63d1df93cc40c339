SELECT manager_id, count(*) AS picks,
       sum(minutes)::BIGINT AS minutes,
       sum(goals_scored)::BIGINT AS goals_scored,
       sum(assists)::BIGINT AS assists,
       sum(clean_sheets)::BIGINT AS clean_sheets,
       sum(total_points)::BIGINT AS total_points,
       sum(if(ict_index SIMILAR TO '-?[0-9]{1,9}(\.[0-9])?', ict_index, '0')::DECIMAL(18, 1))
           ::DECIMAL(28, 1) AS ict_index
FROM player_allocation JOIN player_stats USING (player_id, gameweek)
GROUP BY manager_id
