WITH mined AS {{mine_dataset}}
SELECT mode, repository, source_tool, severity, count(*) AS n_findings
FROM (
    SELECT 'only_repo' AS mode, * FROM mined
    WHERE repository = 'velmora-mono' AND repository IN (SELECT repository FROM {{named_entries}})
    UNION ALL SELECT 'skip_codeql', * FROM mined WHERE source_tool <> 'codeql'
    UNION ALL SELECT 'skip_grype', * FROM mined WHERE source_tool <> 'grype'
)
GROUP BY ALL
