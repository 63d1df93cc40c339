-- uses: latest_live
SELECT gameweek, coalesce(e.id, 0) AS player_id, coalesce(e.stats.total_points, 0) AS points,
       [coalesce(x.fixture, 0) FOR x IN e.explain] AS matches
FROM (SELECT gameweek, unnest(doc.elements) AS e, generate_subscripts(doc.elements, 1) AS n
      FROM latest_live)
QUALIFY row_number() OVER (PARTITION BY gameweek, player_id ORDER BY n) = 1
