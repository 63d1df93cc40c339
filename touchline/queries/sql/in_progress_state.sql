-- uses: good_polls
SELECT *, in_progress
          OR lag(in_progress, 1, false) OVER (PARTITION BY gameweek ORDER BY fetched_at, seq)
          OR row_number() OVER (ORDER BY fetched_at, seq) = 1 AS refresh_due
FROM (SELECT seq, gameweek, fetched_at,
             coalesce(last_value(says_live IGNORE NULLS) OVER polls, false) AS in_progress
      FROM good_polls WINDOW polls AS (PARTITION BY gameweek ORDER BY fetched_at, seq))
