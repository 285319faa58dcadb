WITH items AS (
    SELECT run_date, 'kpi' AS panel, unnest(['total', 'critical', 'high', 'repositories']) AS item,
        unnest([count(*), count(*) FILTER (severity = 'critical'),
            count(*) FILTER (severity = 'high'), count(DISTINCT repository)]) AS n
    FROM findings GROUP BY run_date
    UNION ALL SELECT run_date, 'severity', severity, count(*) FROM findings GROUP BY ALL
    UNION ALL SELECT run_date, 'repository', repository, count(*) FROM findings GROUP BY ALL
    UNION ALL SELECT run_date, 'type', type, count(*) FROM findings GROUP BY ALL
    UNION ALL SELECT run_date, 'package', package_name, count(*) FROM findings GROUP BY ALL
), labels (panel, item, shown) AS (
    VALUES ('severity', 'critical', 'Crítica'), ('severity', 'high', 'Alta'),
        ('severity', 'medium', 'Media'), ('severity', 'low', 'Baja'),
        ('type', 'dependency', 'Dependencia'), ('type', 'code', 'Código')
)
SELECT run_date, panel, item, coalesce(shown, item) AS label, n,
    row_number() OVER (PARTITION BY run_date, panel ORDER BY n DESC, item) AS place
FROM items LEFT JOIN labels USING (panel, item)
WHERE item IS NOT NULL
QUALIFY panel <> 'package' OR place <= 10
