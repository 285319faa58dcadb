SELECT source_tool, file_name, repository, reason, coalesce(length(content), 0) AS n_chars
FROM (
    SELECT 'codeql' AS source_tool, * FROM {{checked_logs}}
    UNION ALL SELECT 'grype', * FROM {{checked_reports}}
)
WHERE reason IS NOT NULL
