-- uses: scores
WITH judged AS (
    SELECT *, points * count(*) OVER field > sum(points) OVER field AS high
    FROM scores WINDOW field AS (PARTITION BY gameweek)
), runs AS (
    SELECT *, gameweek - row_number() OVER (PARTITION BY manager_id, high ORDER BY gameweek) AS run
    FROM judged
)
SELECT manager_id, gameweek, points, count(*) OVER recent AS form_weeks,
       (round(1000 * sum(points) OVER recent / count(*) OVER recent) / 1000)::DECIMAL(13, 3)
           AS form_avg,
       if(high, row_number() OVER (PARTITION BY manager_id, high, run ORDER BY gameweek), 0)
           AS streak
FROM runs
WINDOW recent AS (PARTITION BY manager_id ORDER BY gameweek RANGE 3 PRECEDING)
