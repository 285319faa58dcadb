-- Every dataset document with the steps, counters and times of its summary.
SELECT *, coalesce(json_extract(summary, '$.step_results[*]'), []) AS steps,
    list_transform(
        json_extract(summary, ['repos_processed', 'repos_failed', 'total_vulnerabilities']),
        lambda number: {{json_integer}}
    ) AS counters,
    list_transform(
        json_extract_string(summary, ['started_at', 'finished_at']), lambda iso: {{iso_time}}
    ) AS times
FROM {{shaped_datasets}}
