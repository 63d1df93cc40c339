-- uses: holdings
WITH counts AS (
    SELECT player_id, gameweek, count(*) AS owners, count(*) FILTER (starts) AS starters
    FROM holdings GROUP BY ALL
)
SELECT c.*,
       c.owners / (SELECT count(DISTINCT manager_id) FROM holdings h WHERE h.gameweek = c.gameweek)
           AS owned_share,
       c.owners - coalesce(earlier.owners, 0) AS owner_change
FROM counts c LEFT JOIN counts earlier
    ON earlier.player_id = c.player_id AND earlier.gameweek = c.gameweek - 1
