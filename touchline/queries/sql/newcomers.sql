-- uses: league_member_ids, stream_onboarding
SELECT manager_id, count(*) AS new_leagues
FROM league_member_ids SEMI JOIN stream_onboarding USING (league_id)
GROUP BY ALL
