WITH timed AS (
    SELECT
        detected_at::DATE AS day,
        lower(coalesce(severity, 'unknown')) AS severity,
        (repository, type, vulnerability_id, location, package_name, installed_version, detected_at)
            AS detection,
        received_at > detected_at + INTERVAL 7 DAY AS late,
        received_at < detected_at - INTERVAL 1 DAY AS early
    FROM findings
)
SELECT
    day,
    severity,
    count(DISTINCT detection) FILTER (NOT late AND NOT early) AS n_detections,
    count(*) FILTER (NOT late AND NOT early) - n_detections AS n_copies,
    count(*) FILTER (late) AS n_late,
    count(*) FILTER (early) AS n_early
FROM timed
GROUP BY day, severity
