SELECT source_tool, file_name, if(written_at < TIMESTAMP '2026-03-31', 1, 2) AS attempt,
    if(reason IS NULL, 'success', 'failed') AS status, coalesce(len(items), 0) AS n_findings
FROM (
    SELECT 'codeql' AS source_tool, *, json_type(doc, '$.runs[*].results[*]') AS items
    FROM {{checked_logs}}
    UNION ALL
    SELECT 'grype', *, json_type(doc, '$.matches[*]') FROM {{checked_reports}}
)
