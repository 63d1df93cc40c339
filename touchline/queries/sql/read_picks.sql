-- uses: good_picks
SELECT seq, manager_id, gameweek, len(squad) AS picks,
       coalesce(array_to_string([coalesce(p.element, 0) FOR p IN squad], ','), '') AS players,
       [coalesce(p.element, 0) FOR p IN squad IF p.is_captain][1] AS captain_id,
       [coalesce(p.element, 0) FOR p IN squad IF p.is_vice_captain][1] AS vice_captain_id,
       coalesce(list_sum([p.multiplier FOR p IN squad]), 0)::BIGINT AS multiplier_sum,
       subs
FROM good_picks
