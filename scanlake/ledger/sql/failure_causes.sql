SELECT step_name,
    regexp_replace(regexp_replace(first_line, '''[^'']*''', '*', 'g'), '[0-9]+', '#', 'g')
        AS signature,
    count(*) AS n_failures, count(DISTINCT repo_name) AS n_repos,
    min(run_date) AS first_run, max(run_date) AS last_run
FROM (
    SELECT DISTINCT *, regexp_split_to_array(coalesce(error_message, ''), '[\r\n]')[1] AS first_line
    FROM step_results WHERE status = 'failed'
)
GROUP BY ALL
