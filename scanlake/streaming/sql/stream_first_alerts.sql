SELECT repository, vulnerability_id, min(detected_at) AS first_detected_at,
    min(run_date) AS first_run, min(lower(severity)) AS severity
FROM findings WHERE lower(findings.severity) IN ('critical', 'high') GROUP BY ALL
