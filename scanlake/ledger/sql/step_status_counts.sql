SELECT run_date, step_name, count(*) AS n_total,
    count(*) FILTER (status = 'success') AS n_success,
    count(*) FILTER (status = 'failed') AS n_failed,
    count(*) FILTER (status = 'skipped') AS n_skipped,
    count(*) FILTER (status <> 'success') AS n_unsuccessful,
    count(DISTINCT repo_name) AS n_repos, n_success / n_total AS success_rate
FROM step_results GROUP BY run_date, step_name
