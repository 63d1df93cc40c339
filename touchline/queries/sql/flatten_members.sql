-- uses: latest_leagues
SELECT coalesce(e.entry_id, 0) AS manager_id,
       coalesce(e.entry_name, '') AS team_name,
       coalesce(e.id, 0) AS member_id,
       upper(e.joined_time)::TIMESTAMPTZ AS joined_time,
       coalesce(e.player_first_name, '') AS first_name,
       coalesce(e.player_last_name, '') AS last_name,
       coalesce(e.short_name, '') AS short_name,
       coalesce(e.waiver_pick, 0) AS waiver_pick,
       league_id, n - 1 AS ordinal
FROM (SELECT league_id, unnest(doc.league_entries) AS e,
             generate_subscripts(doc.league_entries, 1) AS n
      FROM latest_leagues)
