WITH last_episodes AS (
    SELECT * FROM {{finding_episodes}} WHERE type = 'dependency'
    QUALIFY episode = max(episode) OVER (
        PARTITION BY repository, vulnerability_id, location, package_name)
), installed AS {{bill_artifacts}}, verdicts AS (
    SELECT repository, vulnerability_id, min(verdict) AS verdict FROM {{match_advisories}} GROUP BY ALL
)
SELECT repository, vulnerability_id, location, issue.package_name, closed_on, CASE
    WHEN advisory.revision_id IS NULL AND vulnerability_id IN (SELECT vulnerability_id FROM advisories)
        THEN 'withdrawn'
    WHEN advisory.ecosystem IS NULL
        OR NOT coalesce(lower(advisory.package_name) = lower(issue.package_name), false)
        OR repository NOT IN (SELECT repository FROM installed WHERE name IS NOT NULL)
        THEN 'unverifiable'
    WHEN NOT EXISTS (
        FROM installed
        WHERE installed.repository = issue.repository AND installed.type = advisory.ecosystem
            AND lower(installed.name) = lower(advisory.package_name))
        THEN 'removed'
    WHEN verdict = 'affected' THEN 'still_affected'
    ELSE coalesce(verdict, 'safe_version')
END AS outcome
FROM last_episodes AS issue
LEFT JOIN {{current_advisories}} AS advisory USING (vulnerability_id)
LEFT JOIN verdicts USING (repository, vulnerability_id)
WHERE closed_on IS NOT NULL
