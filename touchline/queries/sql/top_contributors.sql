-- uses: holdings
SELECT manager_id,
       row_number() OVER (PARTITION BY manager_id ORDER BY sum(points) DESC, player_id) AS place,
       player_id, count(*) AS weeks, sum(points)::BIGINT AS points
FROM holdings
GROUP BY manager_id, player_id
QUALIFY place <= 3
