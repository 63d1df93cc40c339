-- uses: named_managers, latest_entries
SELECT manager_id, requests, manager_id IN (SELECT manager_id FROM league_member) AS registered,
       league_id, coalesce(league_id IN (SELECT league_id FROM league), false) AS league_stored
FROM (SELECT manager_id, count(*) AS requests FROM named_managers GROUP BY ALL)
LEFT JOIN latest_entries USING (manager_id)
