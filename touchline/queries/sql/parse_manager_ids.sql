SELECT request_id, ordinal, typed,
       CASE WHEN typed SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(typed AS BIGINT) END AS manager_id,
       CASE WHEN manager_id IS NOT NULL THEN NULL
            WHEN coalesce(typed, '') = '' THEN 'empty'
            WHEN typed SIMILAR TO '[+-]?[0-9]+' THEN 'out_of_range'
            ELSE 'not_a_number' END AS reason
FROM (SELECT request_id, generate_subscripts(manager_ids, 1) - 1 AS ordinal,
             unnest(manager_ids) AS typed
      FROM report_requests)
