SELECT file_name, id AS artifact_id, name AS package_name, depth, coalesce(n, 0) AS n_dependents
FROM {{bill_nodes}}
LEFT JOIN (
    SELECT file_name, id, min(steps) AS depth FROM {{bill_paths}} WHERE from_direct GROUP BY ALL
) USING (file_name, id)
LEFT JOIN (
    SELECT file_name, parent AS id, count(*) AS n FROM {{bill_dependencies}} GROUP BY ALL
) USING (file_name, id)
