-- uses: all_responses
SELECT resource, to_timestamp(floor(epoch(fetched_at) / 900) * 900) AS period_start,
       count(*) AS fetches,
       count(*) FILTER (status IS NULL) AS no_answer,
       count(*) FILTER (status <> 200) AS http_errors,
       count(*) FILTER (status = 200 AND coalesce(body, '') = '') AS empty_bodies,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM all_responses
WHERE resource IN ('entry', 'picks')
GROUP BY ALL
