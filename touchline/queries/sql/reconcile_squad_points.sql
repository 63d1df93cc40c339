-- uses: scores, holdings
SELECT manager_id, gameweek, s.points, sum(if(starts, h.points, 0))::BIGINT AS starter_points,
       s.points - starter_points AS difference
FROM scores s JOIN holdings h USING (manager_id, gameweek)
GROUP BY manager_id, gameweek, s.points
HAVING difference <> 0
