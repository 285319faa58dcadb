WITH covered AS (
    SELECT repository, 'codeql' AS type, true AS scanned FROM {{checked_logs}} WHERE reason IS NULL
    UNION SELECT repository, 'dependency', true FROM {{checked_reports}} WHERE reason IS NULL
)
SELECT repository, type, vulnerability_id, location, package_name,
    CASE WHEN bool_and(fresh) THEN 'inserted' WHEN bool_or(fresh) THEN 'updated'
        WHEN bool_or(scanned) THEN 'closed' ELSE 'kept' END AS action,
    min(detected_at) AS first_seen, max(detected_at) AS last_seen
FROM (
    SELECT *, false AS fresh FROM findings
    UNION ALL BY NAME SELECT *, true AS fresh FROM {{sarif_findings}}
    UNION ALL BY NAME SELECT *, true AS fresh FROM {{dependency_findings}}
)
LEFT JOIN covered USING (repository, type) GROUP BY ALL
