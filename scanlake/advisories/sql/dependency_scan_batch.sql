WITH affected AS (
    SELECT repository, count(*) AS n
    FROM {{match_advisories}} WHERE verdict = 'affected' GROUP BY ALL
)
SELECT bill.file_name, if(report.file_name IS NULL, 'scan', 'cache') AS origin,
    if(reason IS NULL, 'success', 'failed') AS status, coalesce(len(artifacts), 0) AS n_packages,
    coalesce(if(report.file_name IS NULL, n, len(json_type(doc, '$.matches[*]'))), 0) AS n_findings
FROM {{bills}} bill
LEFT JOIN {{checked_reports}} report ON report.file_name = bill.file_name
LEFT JOIN affected ON affected.repository = bill.repository
