-- uses: new_leagues, stream_onboarding
SELECT * FROM league
UNION ALL BY NAME
SELECT * FROM new_leagues SEMI JOIN stream_onboarding USING (league_id)
