SELECT reach.file_name, start AS artifact_id, name AS package_name,
    count(DISTINCT reach.id) AS n_vulnerable_packages,
    count(DISTINCT vulnerability_id) AS n_vulnerabilities, min(steps) AS nearest_steps
FROM {{bill_paths}} reach
JOIN {{report_matches}} flaw
    ON flaw.file_name = reach.file_name AND (item ->> '$.artifact.id') = reach.id
JOIN {{bill_nodes}} direct ON direct.file_name = reach.file_name AND direct.id = start
WHERE from_direct GROUP BY reach.file_name, start, name
