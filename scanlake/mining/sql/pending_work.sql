WITH calls AS {{checked_calls}}, states AS (
    SELECT listed.*, clone.failed
    FROM {{coverage_matrix}} listed
    LEFT JOIN calls clone ON repo_name = repository AND step_name = 'clone' AND latest
    WHERE in_manifest
), to_do AS (
    SELECT repository, 'clone' AS stage FROM states WHERE failed IS NOT FALSE
    UNION ALL SELECT repository, 'codeql' FROM states WHERE failed IS NOT TRUE AND NOT has_sarif
    UNION ALL SELECT repository, 'syft' FROM states WHERE failed IS NOT TRUE AND NOT has_sbom
    UNION ALL SELECT repository, 'grype' FROM states WHERE failed IS NOT TRUE AND NOT has_report
)
SELECT repository, stage, count(call_id) AS n_failed_calls
FROM to_do
LEFT JOIN calls ON failed AND repo_name = repository
    AND stage = if(step_name IN ('codeql_db', 'codeql_analyze'), 'codeql', step_name)
GROUP BY ALL
