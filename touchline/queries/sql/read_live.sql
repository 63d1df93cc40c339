-- uses: decoded_live
SELECT seq, fetched_at, coalesce(id, 0) AS player_id, gameweek,
       ifnull(COLUMNS('minutes|goals|assists|clean_sheets|penalties|cards|saves|bonus|bps'), 0),
       ifnull(COLUMNS('influence|creativity|threat|ict_index'), ''),
       coalesce(total_points, 0) AS total_points,
       coalesce(in_dreamteam, false) AS in_dreamteam
FROM (SELECT seq, fetched_at, gameweek, e.id, unnest(e.stats)
      FROM (SELECT *, unnest(doc.elements) AS e FROM decoded_live WHERE reason IS NULL))
