-- uses: response_verdicts
SELECT seq, gameweek, fetched_at, status, body, reason, from_json(sound_body, '{
    "elements": [{"id": "int8",
        "stats": {"minutes": "int8", "goals_scored": "int8", "assists": "int8",
            "clean_sheets": "int8", "goals_conceded": "int8", "own_goals": "int8",
            "penalties_saved": "int8", "penalties_missed": "int8", "yellow_cards": "int8",
            "red_cards": "int8", "saves": "int8", "bonus": "int8", "bps": "int8",
            "influence": "text", "creativity": "text", "threat": "text", "ict_index": "text",
            "total_points": "int8", "in_dreamteam": "bool"},
        "explain": [{"fixture": "int8",
            "stats": [{"identifier": "text", "points": "int8", "value": "int8"}]}]}]}') AS doc
FROM response_verdicts
WHERE resource = 'live'
