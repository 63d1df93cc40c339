-- uses: latest_picks
SELECT coalesce(p.element, 0) AS player_id, manager_id, gameweek,
       coalesce(p.position, 0) AS squad_position
FROM (SELECT manager_id, gameweek, unnest(squad) AS p FROM latest_picks)
