-- uses: flatten_picks, latest_picks
WITH refetched AS (
    SELECT manager_id, gameweek, true AS is_fresh
    FROM latest_picks SEMI JOIN league_member USING (manager_id)
), compared AS (
    SELECT manager_id, gameweek, count(was) AS old_picks, count(becomes) AS new_picks,
           count(was + becomes) AS in_both
    FROM (SELECT DISTINCT *, 1 AS was FROM player_allocation)
    FULL JOIN (SELECT DISTINCT *, 1 AS becomes
               FROM flatten_picks SEMI JOIN league_member USING (manager_id))
        USING (manager_id, gameweek, player_id, squad_position)
    GROUP BY ALL
)
SELECT manager_id, gameweek,
       CASE WHEN is_fresh IS NULL THEN 'kept' WHEN old_picks = 0 THEN 'inserted'
            WHEN new_picks = 0 THEN 'deleted'
            WHEN old_picks = in_both AND new_picks = in_both THEN 'unchanged'
            ELSE 'replaced' END AS action,
       if(is_fresh, new_picks, old_picks) AS picks,
       if(is_fresh, new_picks - in_both, 0) AS added,
       if(is_fresh, old_picks - in_both, 0) AS removed
FROM compared LEFT JOIN refetched USING (manager_id, gameweek)
