SELECT league_id, league_id IN (SELECT league_id FROM league) AS "stored",
       count(DISTINCT manager_id) AS members
FROM (SELECT league_id FROM league UNION SELECT league_id FROM league_member
      UNION SELECT league_id FROM league_responses)
LEFT JOIN league_member USING (league_id)
GROUP BY league_id
