-- uses: scores
SELECT manager_id, n AS weeks,
       (round(1000 * covariation / variation) / 1000)::DECIMAL(13, 3) AS slope,
       (round(1000 * (y * variation - covariation * x) / (n * variation)) / 1000)::DECIMAL(13, 3)
           AS intercept,
       (round(1000 * (y * variation + covariation * (n * next_x - x)) / (n * variation)) / 1000)
           ::DECIMAL(13, 3) AS next_points
FROM (SELECT manager_id, count(*) AS n, sum(gameweek) AS x, sum(points) AS y,
             n * sum(gameweek * points) - x * y AS covariation,
             n * sum(gameweek * gameweek) - x * x AS variation, max(gameweek) + 1 AS next_x
      FROM scores GROUP BY manager_id HAVING n >= 2)
