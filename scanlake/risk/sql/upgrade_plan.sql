WITH last_run AS (
    SELECT *, fixed_version AS version FROM findings
    QUALIFY run_date = max(run_date) OVER (PARTITION BY repository)
)
SELECT repository, package_name, installed_version, run_date,
    count(DISTINCT vulnerability_id) AS n_vulnerabilities,
    count(DISTINCT vulnerability_id) FILTER (sort_key IS NOT NULL) AS n_fixable,
    count(DISTINCT vulnerability_id) FILTER (lower(severity) IN ('critical', 'high')) AS n_priority,
    first(version ORDER BY sort_key DESC, version) FILTER (sort_key IS NOT NULL) AS target_version
FROM (SELECT *, {{plain_version}} AS sort_key FROM last_run)
WHERE type = 'dependency' AND package_name <> '' GROUP BY ALL
