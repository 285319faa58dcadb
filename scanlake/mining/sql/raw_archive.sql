SELECT source_tool, file_name, written_at, strlen(content) AS n_bytes, sha256(content) AS sha256
FROM (
    SELECT 'codeql' AS source_tool, file_name, written_at, content FROM sarif_logs
    UNION ALL
    SELECT 'grype', file_name, written_at, content FROM grype_reports
    UNION ALL
    SELECT DISTINCT 'syft', repo_name || '.' || call_id || '.out', started_at, stdout
    FROM tool_calls WHERE step_name = 'syft' AND stdout IS NOT NULL
)
