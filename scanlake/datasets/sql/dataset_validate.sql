WITH datasets AS {{stored_summaries}}, counted AS (
    SELECT file_name,
        count(DISTINCT step ->> 'repo_name') FILTER ((step ->> 'status') = 'failed') AS failed,
        count(DISTINCT step ->> 'repo_name') FILTER ((step ->> 'status') IN ('failed', 'success'))
            AS attempted
    FROM (SELECT file_name, unnest(steps) AS step FROM datasets) GROUP BY ALL
)
SELECT file_name, shape, len(items) AS n_findings,
    CASE WHEN shape <> 'broken' THEN list_filter(
        ['description', 'location', 'package_name', 'repository', 'severity', 'source_tool',
            'vulnerability_id'],
        lambda name: NOT list_contains(present, name))
    END AS missing_columns,
    counters[3] = len(items) AS total_ok, counters[2] = coalesce(failed, 0) AS failed_ok,
    counters[1] = coalesce(attempted - failed, 0) AS processed_ok
FROM (SELECT *, flatten(list_transform(items, lambda i: json_keys(i))) AS present FROM datasets)
LEFT JOIN counted USING (file_name)
