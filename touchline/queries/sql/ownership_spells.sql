-- uses: holdings
SELECT manager_id, player_id, min(gameweek) AS first_gameweek, max(gameweek) AS last_gameweek,
       sum(points)::BIGINT AS points,
       last_gameweek = (SELECT max(gameweek) FROM player_allocation) AS is_open
FROM (SELECT *, gameweek - row_number() OVER (PARTITION BY manager_id, player_id ORDER BY gameweek)
                    AS run
      FROM holdings)
GROUP BY manager_id, player_id, run
