WITH ratings AS (
    SELECT vulnerability_id, modified_at,
        arg_max(if(withdrawn, 'withdrawn', lower(coalesce(severity, 'unknown'))), revision_id)
            AS rating
    FROM advisories GROUP BY ALL
), newest AS (
    SELECT vulnerability_id, arg_max(rating, modified_at) AS rating FROM ratings GROUP BY ALL
)
SELECT run_date, lower(coalesce(severity, 'unknown')) AS severity_reported,
    coalesce(ratings.rating, 'absent') AS severity_then,
    coalesce(newest.rating, 'absent') AS severity_now,
    count(*) AS n_findings, count(DISTINCT repository) AS n_repos
FROM findings
ASOF LEFT JOIN ratings
    ON findings.vulnerability_id = ratings.vulnerability_id AND detected_at >= modified_at
LEFT JOIN newest ON findings.vulnerability_id = newest.vulnerability_id
WHERE type = 'dependency' GROUP BY ALL
