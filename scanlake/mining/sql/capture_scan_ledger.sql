WITH printed AS {{printed_bills}}, reports AS {{checked_reports}}, active AS {{active_repositories}},
saved AS (SELECT repository FROM {{bills}}), defects AS (
    SELECT repository, 'codeql' AS step_name, file_name, reason FROM {{checked_logs}}
    WHERE reason IS NOT NULL AND repository IN (FROM active)
    UNION ALL
    SELECT repository, 'grype', coalesce(file_name, repository || '.json'),
        CASE WHEN file_name IS NOT NULL THEN reason WHEN NOT readable THEN 'no_artifacts_list' END
    FROM (FROM saved UNION ALL BY NAME FROM printed) LEFT JOIN reports USING (repository)
), steps AS (
    SELECT repo_name, step_name, call_id, status, error_message FROM {{step_ledger}}
    WHERE step_name IN ('clone', 'codeql_db', 'codeql_analyze')
        AND repo_name IN (SELECT repository FROM {{named_entries}})
    UNION ALL
    SELECT repository, step_name, NULL, if(count(reason) > 0, 'failed', 'success'),
        min('Cannot read ''' || file_name || ''': ' || reason)
    FROM defects GROUP BY repository, step_name
    UNION ALL
    SELECT repository, 'syft', NULL,
        CASE WHEN repository IN (FROM saved) THEN 'skipped'
            WHEN repository IN (SELECT repository FROM printed) THEN 'success'
            WHEN repository IN (SELECT repo_name FROM tool_calls WHERE step_name = 'syft')
            THEN 'failed' END,
        'No call printed a bill of materials'
    FROM active
)
SELECT repo_name, step_name, call_id, status,
    CASE WHEN status = 'failed' OR (status = 'skipped' AND step_name = 'clone') THEN NULL
        WHEN step_name = 'clone' THEN 'data/repos/' || repo_name
        WHEN step_name = 'codeql_db' THEN 'data/codeql-dbs/' || repo_name
        WHEN step_name = 'codeql_analyze' THEN 'data/results/codeql/' || repo_name || '.sarif'
        WHEN step_name = 'syft' THEN 'data/results/sboms/' || repo_name || '.json'
        ELSE 'data/results/vulnerabilities/' || repo_name || '.json' END AS output_path,
    CASE WHEN status = 'failed' THEN error_message END AS error_message
FROM steps WHERE status IS NOT NULL
