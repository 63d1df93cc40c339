-- Each path in a body with its kind: OBJECT, ARRAY, i(nteger), s(tring), b(oolean) or t(ime).
SELECT resource, fullkey AS path, coalesce(atom ->> '$', type) AS kind
FROM (VALUES
    ('entry', '{
        "history": [{"id": "i", "points": "i", "total_points": "i", "event_transfers": "i",
            "points_on_bench": "i", "entry": "i", "event": "i"}],
        "entry": {"event_points": "i", "favourite_team": "i", "id": "i", "league_set": ["i"],
            "name": "s", "overall_points": "i", "player_first_name": "s", "player_last_name": "s",
            "region_name": "s", "region_code_short": "s", "region_code_long": "s",
            "started_event": "i", "transactions_event": "i", "transactions_total": "i"}}'),
    ('league', '{
        "league": {"admin_entry": "i", "closed": "b", "draft_dt": "t", "draft_pick_time_limit": "i",
            "draft_status": "s", "draft_tz_show": "s", "id": "i", "ko_rounds": "i",
            "make_code_public": "b", "max_entries": "i", "min_entries": "i", "name": "s",
            "scoring": "s", "start_event": "i", "stop_event": "i", "trades": "s",
            "transaction_mode": "s", "variety": "s"},
        "league_entries": [{"entry_id": "i", "entry_name": "s", "id": "i", "joined_time": "t",
            "player_first_name": "s", "player_last_name": "s", "short_name": "s",
            "waiver_pick": "i"}],
        "standings": [{"event_total": "i", "last_rank": "i", "league_entry": "i", "rank": "i",
            "rank_sort": "i", "total": "i"}]}'),
    ('picks', '{
        "picks": [{"element": "i", "position": "i", "is_captain": "b", "is_vice_captain": "b",
            "multiplier": "i"}],
        "subs": []}'),
    ('fixtures', '[{
        "code": "i", "event": "i", "finished": "b", "finished_provisional": "b", "id": "i",
        "kickoff_time": "t", "minutes": "i", "provisional_start_time": "b", "started": "b",
        "team_a": "i", "team_a_score": "i", "team_h": "i", "team_h_score": "i",
        "stats": [{"identifier": "s", "a": [], "h": [{"value": "i", "element": "i"}]}],
        "team_h_difficulty": "i", "team_a_difficulty": "i", "pulse_id": "i"}]'),
    ('live', '{
        "elements": [{"id": "i",
            "stats": {"minutes": "i", "goals_scored": "i", "assists": "i", "clean_sheets": "i",
                "goals_conceded": "i", "own_goals": "i", "penalties_saved": "i",
                "penalties_missed": "i", "yellow_cards": "i", "red_cards": "i", "saves": "i",
                "bonus": "i", "bps": "i", "influence": "s", "creativity": "s", "threat": "s",
                "ict_index": "s", "total_points": "i", "in_dreamteam": "b"},
            "explain": [{"fixture": "i",
                "stats": [{"identifier": "s", "points": "i", "value": "i"}]}]}]}')
) shapes(resource, shape), json_tree(shape)
