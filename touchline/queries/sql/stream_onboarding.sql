-- uses: named_managers, latest_entries, new_leagues, flatten_members
SELECT league_id, league_name,
       (SELECT count(*) FROM flatten_members m WHERE m.league_id = asks.league_id) AS members,
       count(DISTINCT request_id) AS requests,
       first(request_id ORDER BY requested_at, request_id) AS first_request_id,
       min(requested_at) AS first_requested_at
FROM (SELECT request_id, requested_at, league_id, league_name
      FROM named_managers ANTI JOIN league_member USING (manager_id)
      JOIN latest_entries USING (manager_id) JOIN new_leagues USING (league_id)) asks
GROUP BY league_id, league_name
