-- uses: decoded_entries
WITH shown AS (
    SELECT manager_id, fetched_at, seq, coalesce(doc.entry.name, '') AS team_name, league_id
    FROM decoded_entries WHERE reason IS NULL
), marked AS (
    SELECT *, lag(team_name) OVER fetches IS DISTINCT FROM team_name
              OR lag(league_id) OVER fetches IS DISTINCT FROM league_id AS changed
    FROM shown WINDOW fetches AS (PARTITION BY manager_id ORDER BY fetched_at, seq)
), numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY manager_id ORDER BY fetched_at, seq) AS run
    FROM marked
)
SELECT manager_id, run::BIGINT AS version, team_name, league_id, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY manager_id ORDER BY run) AS valid_to,
       count(*) AS fetches
FROM numbered
GROUP BY manager_id, run, team_name, league_id
