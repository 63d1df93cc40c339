SELECT table_name, row_count, row_count = 0 AS is_empty, distinct_keys, latest_gameweek
FROM (
    SELECT 'league', count(*), count(DISTINCT league_id), NULL FROM league
    UNION ALL
    SELECT 'league_member', count(*), count(DISTINCT (league_id, manager_id)), NULL
    FROM league_member
    UNION ALL
    SELECT 'manager', count(*), count(DISTINCT manager_id), NULL FROM manager
    UNION ALL
    SELECT 'manager_history', count(*), count(DISTINCT (manager_id, gameweek)), max(gameweek)
    FROM manager_history
    UNION ALL
    SELECT 'player_allocation', count(*), count(DISTINCT (manager_id, gameweek, player_id)),
           max(gameweek)
    FROM player_allocation
    UNION ALL
    SELECT 'player_stats', count(*), count(DISTINCT (player_id, gameweek)), max(gameweek)
    FROM player_stats
) counted(table_name, row_count, distinct_keys, latest_gameweek)
