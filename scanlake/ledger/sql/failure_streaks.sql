WITH runs AS (
    SELECT repo_name, step_name, run_date, bool_or(status = 'failed') AS failing
    FROM step_results GROUP BY ALL
), islands AS (
    SELECT *, max(run_date) OVER (PARTITION BY repo_name, step_name) AS final_run,
        row_number() OVER (PARTITION BY repo_name, step_name ORDER BY run_date)
        - row_number() OVER (PARTITION BY repo_name, step_name, failing ORDER BY run_date) AS island
    FROM runs
)
SELECT repo_name, step_name, min(run_date) AS first_run, max(run_date) AS last_run,
    count(*) AS n_runs, max(run_date) = max(final_run) AS ongoing
FROM islands WHERE failing GROUP BY repo_name, step_name, island HAVING count(*) >= 2
