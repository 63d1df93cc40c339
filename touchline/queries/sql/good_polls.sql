-- uses: response_verdicts
SELECT seq, gameweek, fetched_at,
       coalesce(from_json(sound_body, '[{"id": "int8", "event": "int8", "kickoff_time": "text",
           "started": "bool", "finished": "bool", "team_h": "int8", "team_a": "int8",
           "team_h_score": "int8", "team_a_score": "int8"}]'), []) AS games,
       len(games) AS total,
       len([g FOR g IN games IF g.started]) AS started,
       len([g FOR g IN games IF g.finished]) AS finished,
       CASE WHEN finished = total THEN false WHEN started > 0 THEN true END AS says_live
FROM response_verdicts
WHERE resource = 'fixtures' AND reason IS NULL
