-- uses: latest_polls
SELECT gameweek, total, started, total - started AS not_started, finished FROM latest_polls
