SELECT * FROM manager_history
QUALIFY row_number() OVER (
    PARTITION BY manager_id, gameweek
    ORDER BY (points, history_id, total_points, event_transfers, points_on_bench) DESC) = 1
