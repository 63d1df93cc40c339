-- uses: named_managers, latest_entries, league_member_ids
WITH RECURSIVE links AS (
    SELECT DISTINCT m.league_id, coalesce(other, 0) AS next_league
    FROM league_member_ids m JOIN latest_entries USING (manager_id),
         unnest(doc.entry.league_set) AS leagues(other)
), reached(league_id, hops) USING KEY (league_id) AS (
    SELECT DISTINCT league_id, 0::BIGINT FROM named_managers JOIN latest_entries USING (manager_id)
    UNION ALL
    SELECT DISTINCT next_league, hops + 1 FROM reached JOIN links USING (league_id)
    WHERE next_league NOT IN (SELECT league_id FROM recurring.reached)
)
SELECT *, league_id IN (SELECT league_id FROM league) AS "stored" FROM reached
