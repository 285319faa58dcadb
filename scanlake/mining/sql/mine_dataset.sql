WITH mined AS (
    SELECT * FROM {{sarif_findings}}
    WHERE repository IN (SELECT repository FROM {{named_entries}})
        AND repository NOT IN (
            SELECT repo_name FROM {{checked_calls}} WHERE step_name = 'clone' AND latest AND failed)
    UNION ALL
    SELECT * FROM {{dependency_findings}} WHERE repository IN (SELECT repository FROM {{bills}})
), ranked AS (
    SELECT *, coalesce(list_position(['critical', 'high', 'medium', 'low'], severity), 5) - 1
        AS severity_rank
    FROM mined
)
SELECT *, rank() OVER (ORDER BY severity_rank, repository, vulnerability_id) AS position FROM ranked
