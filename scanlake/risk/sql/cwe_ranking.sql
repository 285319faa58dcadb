SELECT run_date, 'CWE-' || number AS cwe, count(*) AS n_findings,
    count(*) FILTER (type = 'codeql') AS n_code,
    count(*) FILTER (type = 'dependency') AS n_dependency, count(DISTINCT repository) AS n_repos,
    rank() OVER (PARTITION BY run_date ORDER BY count(DISTINCT repository) DESC) AS place
FROM (
    SELECT *,
        try_cast(regexp_extract(upper(cwe_id), '^(CWE-){1,2}([0-9]+)$', 2) AS HUGEINT) AS number
    FROM findings
)
WHERE number IS NOT NULL GROUP BY run_date, number
