-- uses: parse_manager_ids, latest_entries
SELECT request_id, ordinal, typed, coalesce(reason, 'invalid_manager') AS reason
FROM parse_manager_ids ANTI JOIN latest_entries USING (manager_id)
