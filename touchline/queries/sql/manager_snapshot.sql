-- uses: read_entries, latest_entries
SELECT e.manager_id,
       coalesce((SELECT max(league_name) FROM league l WHERE l.league_id = m.league_id), '')
           AS league_name,
       team_name, first_name, last_name, overall_points AS pts, event_points AS gw_points,
       league_id, transactions_event, transactions_total
FROM read_entries e JOIN latest_entries m USING (seq)
