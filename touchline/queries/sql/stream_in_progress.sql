-- uses: good_polls
SELECT gameweek,
       coalesce(last(says_live ORDER BY fetched_at, seq) FILTER (says_live IS NOT NULL), false)
           AS in_progress,
       min(fetched_at) FILTER (says_live) AS first_live_at,
       max(fetched_at) FILTER (says_live) AS last_live_at,
       max(fetched_at) AS last_polled_at
FROM good_polls
GROUP BY gameweek
