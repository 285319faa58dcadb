WITH flagged AS (
    SELECT *, started_at > INTERVAL 30 MINUTE
        + lag(started_at) OVER (PARTITION BY repo_name ORDER BY started_at) AS opens
    FROM {{checked_calls}}
)
SELECT repo_name, min(started_at) AS first_call_at, max(started_at) AS last_call_at,
    count(*) AS n_calls, count(*) FILTER (failed) AS n_failed
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY repo_name ORDER BY started_at) AS session
    FROM flagged
)
GROUP BY repo_name, session
