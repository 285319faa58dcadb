SELECT run_date,
    rank() OVER (PARTITION BY run_date ORDER BY
        list_position(['critical', 'high', 'medium', 'low'], severity) NULLS LAST,
        repository, vulnerability_id) AS position,
    vulnerability_id, type, source_tool, repository, location, severity, description, cwe_id,
    package_name, installed_version, fixed_version,
    replace(strftime(detected_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS detected_at
FROM findings
