SELECT detected_at::DATE AS day, lower(coalesce(severity, 'unknown')) AS severity,
    count(*) FILTER (received_at <= detected_at + INTERVAL 24 HOUR) AS n_findings,
    count(*) FILTER (received_at > detected_at + INTERVAL 24 HOUR) AS n_late
FROM findings GROUP BY ALL
