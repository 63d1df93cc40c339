-- uses: named_managers
SELECT manager_id, count(*) AS requests, (SELECT count(*) FROM named_managers) AS mentions
FROM named_managers
GROUP BY manager_id
HAVING requests * 500 >= mentions
