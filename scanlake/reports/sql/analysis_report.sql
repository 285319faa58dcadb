WITH shown AS (
    SELECT run_date, repository, source_tool, coalesce(severity, 'Desconocida') AS severity
    FROM findings
), repos AS (
    SELECT run_date, repository, count(*) AS n,
        row_number() OVER (PARTITION BY run_date ORDER BY count(*) DESC, repository) AS place
    FROM shown WHERE lower(source_tool) = 'grype' GROUP BY run_date, repository
), pairs AS (
    SELECT run_date, 'severity_tool' AS section, severity AS r, source_tool AS c
    FROM shown WHERE source_tool IS NOT NULL
    UNION ALL
    SELECT run_date, 'top3', repository, severity
    FROM shown JOIN repos USING (run_date, repository)
    WHERE place <= 3 AND lower(source_tool) = 'grype'
), counted AS (
    SELECT run_date, section, coalesce(r, 'Total General') AS row_label,
        coalesce(c, 'Total General') AS column_label, count(*) AS n
    FROM pairs GROUP BY run_date, section, CUBE (r, c)
)
SELECT run_date, section, row_label, column_label, coalesce(n, 0) AS n
FROM (SELECT DISTINCT run_date, section, row_label FROM counted)
JOIN (SELECT DISTINCT run_date, section, column_label FROM counted) USING (run_date, section)
LEFT JOIN counted USING (run_date, section, row_label, column_label)
UNION ALL SELECT run_date, 'repos', repository, 'Total General', n FROM repos
UNION ALL SELECT run_date, 'top_repo', repository, 'Total General', n FROM repos WHERE place = 1
UNION ALL
SELECT run_date, 'priority', repository,
    unnest(['Críticas', 'Altas', 'Total (Críticas + Altas)']),
    unnest([count(*) FILTER (lower(severity) = 'critical'),
        count(*) FILTER (lower(severity) = 'high'), count(*)])
FROM shown WHERE lower(severity) IN ('critical', 'high') GROUP BY run_date, repository
