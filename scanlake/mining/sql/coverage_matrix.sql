WITH listed AS (SELECT repository FROM {{named_entries}}),
    logs AS (SELECT regexp_replace(file_name, '\.[^.]*$', '') FROM sarif_logs),
    bills AS (SELECT regexp_replace(file_name, '\.[^.]*$', '') FROM sboms),
    reports AS (SELECT regexp_replace(file_name, '\.[^.]*$', '') FROM grype_reports)
SELECT *, in_manifest AND has_sarif AND has_sbom AND has_report AS complete
FROM (
    SELECT repository, repository IN (FROM listed) AS in_manifest,
        repository IN (FROM logs) AS has_sarif, repository IN (FROM bills) AS has_sbom,
        repository IN (FROM reports) AS has_report
    FROM (FROM listed UNION FROM logs UNION FROM bills UNION FROM reports)
)
