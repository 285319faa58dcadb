SELECT run_date, repo_name,
    CASE WHEN bool_or(status = 'failed') OVER own THEN 'failed'
        WHEN bool_or(status = 'success') OVER own THEN 'processed' ELSE 'skipped' END AS state,
    count(*) OVER own AS n_steps, step_name AS last_step, status AS last_status,
    logged_at AS last_logged_at
FROM step_results
WINDOW own AS (PARTITION BY run_date, repo_name)
QUALIFY row_number() OVER (own ORDER BY logged_at DESC, step_name DESC, status DESC) = 1
