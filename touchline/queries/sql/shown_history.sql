-- uses: decoded_entries
SELECT coalesce(h.id, 0) AS history_id,
       coalesce(h.points, 0) AS points,
       coalesce(h.total_points, 0) AS total_points,
       coalesce(h.event_transfers, 0) AS event_transfers,
       coalesce(h.points_on_bench, 0) AS points_on_bench,
       manager_id, coalesce(h.event, 0) AS gameweek, seq, fetched_at
FROM (SELECT *, unnest(doc.history) AS h, generate_subscripts(doc.history, 1) AS n
      FROM decoded_entries WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY seq, gameweek ORDER BY n DESC) = 1
