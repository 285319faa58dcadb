WITH issues AS (
    SELECT repository, vulnerability_id, location, regexp_replace(location, ':[0-9]+$', '') AS file,
        bool_or(lower(severity) IN ('critical', 'high')) AS priority
    FROM findings WHERE type = 'codeql' GROUP BY ALL
), levels AS (
    SELECT *, unnest(range(greatest(len(pieces), 1)))::INT AS depth
    FROM (SELECT *, regexp_extract_all(file, '[^/]+') AS pieces FROM issues)
)
SELECT repository, coalesce(array_to_string(pieces[1:depth], '/'), '') AS directory, depth,
    count(*) AS n_issues, count(*) FILTER (priority) AS n_priority, count(DISTINCT file) AS n_files
FROM levels GROUP BY ALL
