-- uses: shown_history
SELECT manager_id, gameweek, seq, fetched_at,
       lag(points) OVER fetches AS old_points, points AS new_points
FROM (SELECT *, gameweek < max(gameweek) OVER (PARTITION BY seq) AS closed FROM shown_history)
WINDOW fetches AS (PARTITION BY manager_id, gameweek ORDER BY fetched_at, seq)
QUALIFY old_points <> new_points AND lag(closed) OVER fetches
