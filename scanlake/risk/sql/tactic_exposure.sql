SELECT run_date, tactic_id, technique, count(DISTINCT row_no) AS n_findings,
    count(DISTINCT vulnerability_id) AS n_vulnerabilities, count(DISTINCT repository) AS n_repos
FROM (SELECT *, row_number() OVER () AS row_no FROM findings) f
JOIN (SELECT *, split_part(technique_id, '.', 1) AS technique FROM techniques) t
    USING (vulnerability_id)
WHERE tactic_id IS NOT NULL AND technique_id IS NOT NULL
    AND (t.package_name IS NULL OR t.package_name = f.package_name)
GROUP BY run_date, tactic_id, ROLLUP (technique)
