-- uses: good_polls, read_fixtures
WITH polls AS (
    SELECT seq, fetched_at, gameweek FROM good_polls WHERE gameweek BETWEEN 1 AND 38
), known AS (
    SELECT p.seq, p.fetched_at, max({'at': k.fetched_at, 'seq': k.seq}).seq AS known_seq
    FROM polls p JOIN polls k ON (k.fetched_at, k.seq) <= (p.fetched_at, p.seq)
    GROUP BY p.seq, p.fetched_at, k.gameweek
), states AS (
    SELECT k.seq, k.fetched_at, coalesce(max(gameweek), 0) AS last_listed,
           first(event ORDER BY gameweek, ordinal) FILTER (NOT finished) AS next_event,
           first(started ORDER BY gameweek, ordinal) FILTER (NOT finished) AS next_started
    FROM known k LEFT JOIN read_fixtures f ON f.seq = k.known_seq
    GROUP BY ALL
)
SELECT seq, fetched_at,
       coalesce(next_event - 1, last_listed) AS completed_gameweek,
       coalesce(next_event, last_listed) AS current_gameweek,
       coalesce(next_started, true) AS started,
       if(started, current_gameweek, completed_gameweek) AS load_horizon
FROM states
