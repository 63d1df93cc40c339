-- uses: newcomer_profiles
SELECT * FROM newcomer_profiles
UNION ALL BY NAME
SELECT * FROM manager ANTI JOIN newcomer_profiles USING (manager_id)
