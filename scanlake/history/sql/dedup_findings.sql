SELECT run_date, vulnerability_id, type, source_tool, repository, location, severity, description,
    cwe_id, package_name, installed_version, fixed_version, detected_at,
    count(*) OVER copies AS n_copies
FROM findings
WINDOW copies AS (
    PARTITION BY run_date, repository, type, vulnerability_id, location, package_name,
        installed_version)
QUALIFY row_number() OVER (copies ORDER BY detected_at, source_tool NULLS LAST, severity NULLS LAST,
    description NULLS LAST, cwe_id NULLS LAST, fixed_version NULLS LAST) = 1
