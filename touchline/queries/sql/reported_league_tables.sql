-- uses: latest_leagues, flatten_members
SELECT t.league_id, n - 1 AS ordinal, coalesce(s.league_entry, 0) AS member_id,
       m.manager_id, m.team_name,
       coalesce(s.rank, 0) AS league_rank,
       coalesce(s.last_rank, 0) AS last_rank,
       coalesce(s.rank_sort, 0) AS rank_sort,
       coalesce(s.event_total, 0) AS event_total,
       coalesce(s.total, 0) AS total
FROM (SELECT league_id, unnest(doc.standings) AS s, generate_subscripts(doc.standings, 1) AS n
      FROM latest_leagues) t
LEFT JOIN flatten_members m
    ON m.league_id = t.league_id AND m.member_id = coalesce(s.league_entry, 0)
QUALIFY row_number() OVER (PARTITION BY t.league_id, n ORDER BY m.ordinal) = 1
