SELECT file_name, step_index, (step ->> 'repo_name') AS repo_name,
    (step ->> 'step_name') AS step_name, (step ->> 'status') AS status,
    (step ->> 'output_path') AS output_path, (step ->> 'error_message') AS error_message,
    counters[1] AS repos_processed, counters[2] AS repos_failed,
    counters[3] AS total_vulnerabilities, times[1] AS started_at, times[2] AS finished_at
FROM (
    SELECT file_name, counters, times,
        generate_subscripts(steps, 1) - 1 AS step_index, unnest(steps) AS step
    FROM {{stored_summaries}}
)
