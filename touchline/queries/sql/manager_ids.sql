SELECT DISTINCT manager_id FROM league_member
