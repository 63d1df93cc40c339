-- uses: holdings
WITH judged AS (
    SELECT *, row_number() OVER (squad ORDER BY points DESC) <= count_if(starts) OVER squad AS ideal
    FROM holdings WINDOW squad AS (PARTITION BY manager_id, gameweek)
)
SELECT manager_id, count(*) AS weeks, sum(earned)::BIGINT AS starter_points,
       sum(best)::BIGINT AS best_points, best_points - starter_points AS lost_points,
       count(*) FILTER (earned = best) AS perfect_weeks
FROM (SELECT manager_id, sum(if(starts, points, 0)) AS earned, sum(if(ideal, points, 0)) AS best
      FROM judged GROUP BY manager_id, gameweek)
GROUP BY manager_id
