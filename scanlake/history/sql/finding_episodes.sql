WITH sightings AS (
    SELECT repository, type, vulnerability_id, location, package_name, run_date, previous_run,
        next_run, {{worst_severity}} AS worst
    FROM findings JOIN {{good_scans}} USING (repository, run_date) GROUP BY ALL
), flagged AS (
    SELECT *, coalesce(lag(run_date) OVER (
        PARTITION BY repository, type, vulnerability_id, location, package_name ORDER BY run_date
    ) <> previous_run, true) AS opens
    FROM sightings
), numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER (
        PARTITION BY repository, type, vulnerability_id, location, package_name ORDER BY run_date
    ))::INT AS episode
    FROM flagged
)
SELECT repository, type, vulnerability_id, location, package_name, episode,
    min(run_date) AS opened_on, max(run_date) AS last_seen_on,
    last(next_run ORDER BY run_date) AS closed_on, count(*) AS n_runs,
    first(worst ORDER BY run_date) AS severity
FROM numbered GROUP BY ALL
