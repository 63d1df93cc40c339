-- uses: holdings, current_managers
WITH owners AS (
    SELECT league_id, gameweek, player_id, min(manager_id) AS manager_id
    FROM holdings JOIN current_managers USING (manager_id)
    GROUP BY ALL HAVING count(*) = 1
), moves AS (
    SELECT league_id, o.gameweek, earlier.manager_id AS giver, o.manager_id AS receiver,
           count(*) AS players
    FROM owners o JOIN owners earlier USING (league_id, player_id)
    WHERE earlier.gameweek = o.gameweek - 1
    GROUP BY ALL
)
SELECT league_id, gameweek, a.giver AS manager_a, a.receiver AS manager_b,
       a.players AS a_to_b, b.players AS b_to_a
FROM moves a JOIN moves b USING (league_id, gameweek)
WHERE a.giver = b.receiver AND a.receiver = b.giver AND a.giver < a.receiver
