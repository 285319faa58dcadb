WITH claims AS (
    SELECT repository, vulnerability_id, package_name, installed_version, list(verdict) AS said
    FROM (
        SELECT *, 'reported' AS verdict FROM {{dependency_findings}}
        UNION ALL BY NAME SELECT * FROM {{match_advisories}}
    )
    WHERE repository IN (SELECT repository FROM {{bills}})
        AND repository IN (SELECT repository FROM {{checked_reports}} WHERE reason IS NULL)
    GROUP BY ALL
)
SELECT * EXCLUDE (said),
    CASE WHEN list_has_all(said, ['reported', 'affected']) THEN 'confirmed'
        WHEN list_contains(said, 'affected') THEN 'missed'
        WHEN list_contains(said, 'undecided') THEN 'undecided' ELSE 'report_only'
    END AS state
FROM claims WHERE list_has_any(said, ['reported', 'affected'])
