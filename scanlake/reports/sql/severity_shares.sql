WITH known AS (SELECT * FROM findings WHERE source_tool IS NOT NULL), counted AS (
    SELECT run_date, label AS source_tool, count(*) AS n_findings,
        count(*) FILTER (lower(severity) IN ('critical', 'high')) AS n_priority
    FROM (SELECT *, unnest([source_tool, 'Total General']) AS label FROM known)
    GROUP BY run_date, label
)
SELECT counted.*, n_findings / n_all AS tool_share, n_priority / n_findings AS priority_share
FROM counted JOIN (SELECT run_date, count(*) AS n_all FROM known GROUP BY ALL) USING (run_date)
