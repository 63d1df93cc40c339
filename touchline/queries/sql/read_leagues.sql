-- uses: good_leagues
SELECT seq, fetched_at, league_id,
       coalesce(doc.league.name, '') AS league_name,
       coalesce(doc.league.admin_entry, 0) AS admin_entry,
       coalesce(doc.league.closed, false) AS closed,
       upper(doc.league.draft_dt)::TIMESTAMPTZ AS draft_dt,
       coalesce(doc.league.draft_pick_time_limit, 0) AS draft_pick_time_limit,
       coalesce(doc.league.draft_status, '') AS draft_status,
       coalesce(doc.league.draft_tz_show, '') AS draft_tz_show,
       coalesce(doc.league.ko_rounds, 0) AS ko_rounds,
       coalesce(doc.league.make_code_public, false) AS make_code_public,
       coalesce(doc.league.max_entries, 0) AS max_entries,
       coalesce(doc.league.min_entries, 0) AS min_entries,
       coalesce(doc.league.scoring, '') AS scoring,
       coalesce(doc.league.start_event, 0) AS start_event,
       coalesce(doc.league.stop_event, 0) AS stop_event,
       coalesce(doc.league.trades, '') AS trades,
       coalesce(doc.league.transaction_mode, '') AS transaction_mode,
       coalesce(doc.league.variety, '') AS variety,
       coalesce(len(doc.league_entries), 0) AS seats,
       coalesce(len(doc.standings), 0) AS table_rows
FROM good_leagues
