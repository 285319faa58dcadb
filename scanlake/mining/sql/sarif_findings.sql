SELECT rule_id AS vulnerability_id, 'codeql' AS type, 'codeql' AS source_tool, repository, location,
    CASE lower(coalesce(result ->> 'level', 'warning'))
        WHEN 'error' THEN 'high' WHEN 'warning' THEN 'medium'
        WHEN 'note' THEN 'low' WHEN 'recommendation' THEN 'low' ELSE 'unknown'
    END AS severity,
    coalesce(result ->> '$.message.text', '') AS description, cwe_id,
    NULL::TEXT AS package_name, NULL::TEXT AS installed_version, NULL::TEXT AS fixed_version,
    written_at AS detected_at
FROM {{log_results}}
