-- uses: response_verdicts
SELECT seq, manager_id, fetched_at, reason, from_json(sound_body, '{
    "history": [{"id": "int8", "points": "int8", "total_points": "int8", "event_transfers": "int8",
        "points_on_bench": "int8", "event": "int8"}],
    "entry": {"event_points": "int8", "favourite_team": "int8", "id": "int8",
        "league_set": ["int8"], "name": "text", "overall_points": "int8",
        "player_first_name": "text", "player_last_name": "text", "region_name": "text",
        "region_code_short": "text", "region_code_long": "text", "started_event": "int8",
        "transactions_event": "int8", "transactions_total": "int8"}}') AS doc,
    CASE WHEN reason IS NULL THEN coalesce(doc['entry']['league_set'][1], 0) END AS league_id
FROM response_verdicts
WHERE resource = 'entry'
