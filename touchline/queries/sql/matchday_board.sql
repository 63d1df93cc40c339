-- uses: flatten_picks, flatten_fixtures, live_players, season_calendar
WITH games AS (
    SELECT * FROM flatten_fixtures
    QUALIFY row_number() OVER (PARTITION BY gameweek, fixture_id ORDER BY ordinal) = 1
), starters AS (
    SELECT manager_id, s.gameweek, coalesce(any_value(points), 0) AS points,
           count(*) FILTER (started AND NOT finished) AS running,
           count(*) FILTER (NOT finished) AS unfinished
    FROM flatten_picks s LEFT JOIN live_players USING (gameweek, player_id)
    LEFT JOIN games g ON g.gameweek = s.gameweek AND list_contains(matches, fixture_id)
    WHERE s.gameweek = (SELECT current_gameweek FROM season_calendar)
      AND player_id <> 0 AND squad_position BETWEEN 1 AND 11
    GROUP BY manager_id, s.gameweek, player_id
)
SELECT league_id, manager_id, gameweek, sum(points)::BIGINT AS points,
       rank() OVER (PARTITION BY league_id ORDER BY sum(points) DESC) AS league_pos,
       count(*) FILTER (running > 0) AS playing,
       count(*) FILTER (running = 0 AND unfinished > 0) AS to_play,
       count(*) FILTER (unfinished = 0) AS done
FROM (SELECT DISTINCT league_id, manager_id FROM league_member) JOIN starters USING (manager_id)
GROUP BY league_id, manager_id, gameweek
