-- uses: flatten_fixtures
WITH season AS (
    SELECT * FROM flatten_fixtures WHERE gameweek BETWEEN 1 AND 38
), next_up AS (
    SELECT event, started FROM season WHERE NOT finished ORDER BY gameweek, ordinal LIMIT 1
), state AS (
    SELECT event - 1 AS completed_gameweek, event AS current_gameweek, started,
           (SELECT coalesce(bool_or(s.started) AND NOT bool_and(s.finished), false)
            FROM season s WHERE s.gameweek = next_up.event) AS in_progress
    FROM next_up
    UNION ALL
    SELECT coalesce(max(gameweek), 0), coalesce(max(gameweek), 0), true, false
    FROM season HAVING count(*) FILTER (NOT finished) = 0
)
SELECT *, if(started, current_gameweek, completed_gameweek) AS load_horizon,
       if(in_progress, current_gameweek, completed_gameweek) AS gap_horizon
FROM state
