SELECT 'entry' AS resource, * FROM entry_responses
UNION BY NAME SELECT 'league' AS resource, * FROM league_responses
UNION BY NAME SELECT 'picks' AS resource, * FROM picks_responses
UNION BY NAME SELECT 'fixtures' AS resource, * FROM fixture_responses
UNION BY NAME SELECT 'live' AS resource, * FROM live_responses
