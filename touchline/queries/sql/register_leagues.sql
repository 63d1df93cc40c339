-- uses: flatten_members
SELECT *, false AS is_new FROM league_member
UNION ALL BY NAME
SELECT * EXCLUDE (ordinal), true AS is_new FROM flatten_members ANTI JOIN league USING (league_id)
