-- uses: good_polls
SELECT seq, fetched_at, gameweek, n - 1 AS ordinal,
       coalesce(g.id, 0) AS fixture_id,
       coalesce(g.event, 0) AS event,
       upper(g.kickoff_time)::TIMESTAMPTZ AS kickoff_time,
       coalesce(g.started, false) AS started,
       coalesce(g.finished, false) AS finished,
       coalesce(g.team_h, 0) AS team_h,
       coalesce(g.team_a, 0) AS team_a,
       coalesce(g.team_h_score, 0) AS team_h_score,
       coalesce(g.team_a_score, 0) AS team_a_score
FROM (SELECT seq, fetched_at, gameweek, unnest(games) AS g, generate_subscripts(games, 1) AS n
      FROM good_polls)
