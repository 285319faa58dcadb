SELECT DISTINCT run_date, repository, f.vulnerability_id, f.package_name, tactic_id, technique_id,
    n_findings
FROM (
    SELECT run_date, repository, vulnerability_id, package_name, count(*) AS n_findings
    FROM findings WHERE lower(severity) = 'critical' GROUP BY ALL
) f
LEFT JOIN techniques t ON t.vulnerability_id = f.vulnerability_id
    AND tactic_id IS NOT NULL AND technique_id IS NOT NULL
    AND (t.package_name IS NULL OR t.package_name = f.package_name)
