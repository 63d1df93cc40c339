-- uses: response_verdicts
SELECT seq, league_id, fetched_at, from_json(sound_body, '{
    "league": {"admin_entry": "int8", "closed": "bool", "draft_dt": "text",
        "draft_pick_time_limit": "int8", "draft_status": "text", "draft_tz_show": "text",
        "ko_rounds": "int8", "make_code_public": "bool", "max_entries": "int8",
        "min_entries": "int8", "name": "text", "scoring": "text", "start_event": "int8",
        "stop_event": "int8", "trades": "text", "transaction_mode": "text", "variety": "text"},
    "league_entries": [{"entry_id": "int8", "entry_name": "text", "id": "int8",
        "joined_time": "text", "player_first_name": "text", "player_last_name": "text",
        "short_name": "text", "waiver_pick": "int8"}],
    "standings": [{"event_total": "int8", "last_rank": "int8", "league_entry": "int8",
        "rank": "int8", "rank_sort": "int8", "total": "int8"}]}') AS doc
FROM response_verdicts
WHERE resource = 'league' AND reason IS NULL
