-- uses: league_member_ids, latest_leagues
SELECT *
FROM (SELECT league_id, manager_id, 'joined' AS drift
      FROM league_member_ids ANTI JOIN league_member USING (league_id, manager_id)
      UNION
      SELECT league_id, manager_id, 'unlisted'
      FROM league_member ANTI JOIN league_member_ids USING (league_id, manager_id))
SEMI JOIN league USING (league_id)
SEMI JOIN latest_leagues USING (league_id)
WHERE manager_id <> 0
