-- uses: shown_history, latest_entries
SELECT * EXCLUDE (seq, fetched_at) FROM shown_history SEMI JOIN latest_entries USING (seq)
