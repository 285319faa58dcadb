-- The runs in which a repository was processed, each with its neighbours among them.
SELECT repo_name AS repository, run_date,
    lag(run_date) OVER in_order AS previous_run, lead(run_date) OVER in_order AS next_run
FROM step_results GROUP BY repo_name, run_date
HAVING bool_or(status = 'success') AND NOT bool_or(status = 'failed')
WINDOW in_order AS (PARTITION BY repo_name ORDER BY run_date)
