-- uses: latest_picks, latest_live, live_players
SELECT manager_id, count(*) AS weeks, sum(earned)::BIGINT AS captain_points,
       sum(best)::BIGINT AS best_points, sum(best - earned)::BIGINT AS lost_points,
       count(*) FILTER (best = earned) AS perfect_weeks
FROM (SELECT manager_id, max(coalesce(points, 0)) AS best,
             arg_min(coalesce(points, 0), n) FILTER (p.is_captain) AS earned
      FROM (SELECT manager_id, gameweek, unnest(squad) AS p, generate_subscripts(squad, 1) AS n
            FROM latest_picks SEMI JOIN latest_live USING (gameweek)) s
      LEFT JOIN live_players l ON l.gameweek = s.gameweek AND player_id = p.element
      WHERE p.element <> 0
      GROUP BY manager_id, s.gameweek)
WHERE earned IS NOT NULL
GROUP BY ALL
