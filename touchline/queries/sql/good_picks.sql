-- uses: response_verdicts
SELECT seq, manager_id, gameweek, fetched_at,
       coalesce(from_json(sound_body -> '$.picks', '[{"element": "int8", "position": "int8",
           "is_captain": "bool", "is_vice_captain": "bool", "multiplier": "int8"}]'), []) AS squad,
       coalesce(json_array_length(sound_body, '$.subs'), 0)::BIGINT AS subs
FROM response_verdicts
WHERE resource = 'picks' AND reason IS NULL
