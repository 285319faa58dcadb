SELECT call_id, repo_name, step_name,
    CASE WHEN output_existed THEN if(step_name = 'grype', 'success', 'skipped')
        WHEN timed_out THEN 'failed' WHEN exit_code = 0 THEN 'success' ELSE 'failed'
    END AS status,
    CASE WHEN NOT failed THEN NULL
        WHEN timed_out THEN CASE step_name
            WHEN 'clone' THEN 'Clone timed out after 600s'
            WHEN 'codeql_db' THEN 'Timed out after 1800s'
            WHEN 'codeql_analyze' THEN 'Timed out after 600s'
            ELSE 'Timed out after 300s' END
        WHEN step_name = 'clone' THEN left(said, 500)
        WHEN step_name IN ('codeql_db', 'codeql_analyze') THEN left(said, 2000)
        WHEN step_name = 'syft' THEN 'Failed to generate SBOM for ' || repo_name || ': ' || said
        WHEN step_name = 'grype' THEN 'Grype failed for ' || repo_name || ': ' || said
        ELSE said
    END AS error_message
FROM (SELECT *, nullif(trim(stderr, E' \t\r\n'), '') AS said FROM {{checked_calls}})
