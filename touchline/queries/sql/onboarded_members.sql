-- uses: newcomers
SELECT manager_id FROM league_member UNION SELECT manager_id FROM newcomers
