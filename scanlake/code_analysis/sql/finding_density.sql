WITH logs AS (SELECT * FROM {{checked_logs}} WHERE reason IS NULL), results AS (
    SELECT repository, sum(len(json_type(doc, '$.runs[*].results[*]')))::BIGINT AS n_results
    FROM logs GROUP BY ALL
), sizes AS (
    SELECT repository, max({{json_integer}}) AS own_lines
    FROM (
        SELECT repository,
            unnest(json_extract(doc, '$.runs[*].properties.metricResults[*]')) AS metric,
            json_extract(metric, '$.value') AS number
        FROM logs
    )
    WHERE ends_with(metric ->> 'ruleId', '/size/own-lines') GROUP BY ALL
), analysed AS (
    SELECT DISTINCT repository, true AS seen,
        unnest(json_extract_string(doc, '$.runs[*].artifacts[*].location.uri')) AS path
    FROM logs
), sources AS (
    SELECT repository, count(*) AS n_files, count(seen) AS n_seen
    FROM repo_files LEFT JOIN analysed USING (repository, path)
    WHERE ends_with(path, '.py') OR ends_with(path, '.java') GROUP BY ALL
)
SELECT repository, n_results, own_lines,
    CASE WHEN own_lines > 0 THEN 1000 * n_results / own_lines END AS per_thousand_lines,
    coalesce(n_files, 0) AS n_source_files, coalesce(n_seen, 0) AS n_analysed,
    n_seen / n_files AS analysed_share
FROM results LEFT JOIN sizes USING (repository) LEFT JOIN sources USING (repository)
