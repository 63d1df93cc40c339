-- uses: read_live, latest_live
SELECT * EXCLUDE (seq, fetched_at, in_dreamteam) FROM read_live SEMI JOIN latest_live USING (seq)
