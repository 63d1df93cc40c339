-- uses: league_settings
SELECT * FROM league_settings ANTI JOIN league USING (league_id)
