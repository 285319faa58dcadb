WITH entries AS (
    SELECT run_date, 'total' AS section, 'Total vulnerabilities' AS item, count(*) AS n, 0 AS turn
    FROM findings GROUP BY run_date
    UNION ALL
    SELECT run_date, 'severity', severity, count(*),
        list_position(['critical', 'high', 'medium', 'low', 'unknown'], severity)
    FROM findings GROUP BY run_date, severity
    UNION ALL
    SELECT run_date, 'tool', source_tool, count(*), 0 FROM findings GROUP BY run_date, source_tool
    UNION ALL
    SELECT run_date, 'repository', repository, count(*), -count(*)
    FROM findings GROUP BY run_date, repository
)
SELECT run_date, section,
    (row_number() OVER (PARTITION BY run_date, section ORDER BY turn, item))::INT AS place,
    item, n, if(section = 'total', '', '  ') || item || ': ' || n AS line
FROM entries WHERE item IS NOT NULL AND turn IS NOT NULL
QUALIFY section <> 'repository' OR place <= 10
