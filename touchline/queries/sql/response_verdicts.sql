-- uses: all_responses, field_kinds
-- An outline gives the type of each path in a body. Empty objects are blanked first, because an
-- outline cannot tell them from values of mixed types.
WITH outlined AS (
    SELECT resource, seq, json_type(body) AS top_level,
           json_structure(regexp_replace(body, '\{\s*\}', 'null', 'g')) AS outline,
           [body ->> '$.league.draft_dt'] || (body ->> '$.league_entries[*].joined_time')
               || (body ->> '$[*].kickoff_time') AS times
    FROM (SELECT resource, seq, if(json_valid(body), body, NULL) AS body FROM all_responses)
), sound_outlines AS (
    SELECT resource, outline
    FROM (SELECT resource, outline, fullkey AS path, coalesce(atom ->> '$', type) AS found
          FROM (SELECT DISTINCT resource, outline FROM outlined), json_tree(outline))
    JOIN field_kinds USING (resource, path)
    GROUP BY ALL
    HAVING bool_and(found IN ('NULL', kind) OR kind IN ('s', 't')
                    OR (kind = 'i' AND found IN ('BIGINT', 'UBIGINT', 'HUGEINT'))
                    OR (kind = 'b' AND found = 'BOOLEAN'))
), checked AS (
    SELECT resource, seq, top_level = if(resource = 'fixtures', 'ARRAY', 'OBJECT') AND len([
        t FOR t IN times IF t IS NOT NULL AND (TRY_CAST(upper(t) AS TIMESTAMPTZ) IS NULL
            OR upper(t) NOT SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
    ]) = 0 AS decodes
    FROM outlined SEMI JOIN sound_outlines USING (resource, outline)
)
SELECT *, CASE WHEN decodes THEN body END AS sound_body, CASE
    WHEN status IS NULL THEN 'no_answer'
    WHEN status <> 200 THEN 'http_error'
    WHEN body IS NULL OR body SIMILAR TO '[ \t\n\r]*' THEN 'empty_body'
    WHEN decodes IS NOT TRUE THEN 'undecodable'
    WHEN resource = 'entry' AND coalesce(json_array_length(body, '$.entry.league_set'), 0) = 0
        THEN 'no_league' END AS reason
FROM all_responses LEFT JOIN checked USING (resource, seq)
