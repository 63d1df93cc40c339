-- uses: named_managers, decoded_entries
SELECT request_id, n.manager_id, seq,
       CASE WHEN seq IS NOT NULL THEN coalesce(doc.entry.overall_points, 0) END AS pts,
       (epoch_us(requested_at) - epoch_us(fetched_at)) // 1000000 AS age_seconds,
       coalesce(age_seconds <= 900, false) AS fresh
FROM named_managers n LEFT JOIN decoded_entries e
    ON e.manager_id = n.manager_id AND reason IS NULL AND fetched_at <= requested_at
QUALIFY row_number() OVER (
    PARTITION BY request_id, n.manager_id ORDER BY fetched_at DESC, seq DESC) = 1
