-- uses: read_fixtures, latest_polls
SELECT * EXCLUDE (seq, fetched_at) FROM read_fixtures SEMI JOIN latest_polls USING (seq)
