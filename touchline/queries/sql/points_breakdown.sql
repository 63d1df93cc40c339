-- uses: latest_live
SELECT gameweek, coalesce(id, 0) AS player_id, coalesce(fixture, 0) AS fixture_id,
       coalesce(s.identifier, '') AS identifier,
       sum(coalesce(s.value, 0))::BIGINT AS value, sum(coalesce(s.points, 0))::BIGINT AS points
FROM (SELECT gameweek, id, x.fixture, unnest(x.stats) AS s
      FROM (SELECT gameweek, e.id, unnest(e.explain) AS x
            FROM (SELECT gameweek, unnest(doc.elements) AS e FROM latest_live)))
GROUP BY ALL
