-- uses: parse_manager_ids
SELECT DISTINCT request_id, requested_at, manager_id
FROM parse_manager_ids JOIN report_requests USING (request_id)
WHERE manager_id IS NOT NULL
