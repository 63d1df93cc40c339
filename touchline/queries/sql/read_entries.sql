-- uses: decoded_entries
SELECT seq, manager_id, fetched_at,
       coalesce(doc.entry.id, 0) AS entry_id,
       coalesce(doc.entry.name, '') AS team_name,
       coalesce(doc.entry.player_first_name, '') AS first_name,
       coalesce(doc.entry.player_last_name, '') AS last_name,
       coalesce(doc.entry.overall_points, 0) AS overall_points,
       coalesce(doc.entry.event_points, 0) AS event_points,
       coalesce(doc.entry.favourite_team, 0) AS favourite_team,
       coalesce(array_to_string([coalesce(id, 0) FOR id IN doc.entry.league_set], ','), '')
           AS league_set,
       coalesce(doc.entry.region_name, '') AS region_name,
       coalesce(doc.entry.region_code_short, '') AS region_code_short,
       coalesce(doc.entry.region_code_long, '') AS region_code_long,
       coalesce(doc.entry.started_event, 0) AS started_event,
       coalesce(doc.entry.transactions_event, 0) AS transactions_event,
       coalesce(doc.entry.transactions_total, 0) AS transactions_total,
       coalesce(len(doc.history), 0) AS history_items,
       coalesce(list_sum([h.points FOR h IN doc.history]), 0)::BIGINT AS history_points
FROM decoded_entries
WHERE reason IS NULL OR reason = 'no_league'
