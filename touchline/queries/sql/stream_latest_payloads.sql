-- uses: read_picks, latest_picks
SELECT l.manager_id, l.gameweek, seq, fetched_at, picks, players
FROM read_picks JOIN latest_picks l USING (seq)
