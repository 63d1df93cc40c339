-- uses: read_leagues, latest_leagues
SELECT * EXCLUDE (seq, fetched_at, variety, seats, table_rows)
FROM read_leagues SEMI JOIN latest_leagues USING (seq)
