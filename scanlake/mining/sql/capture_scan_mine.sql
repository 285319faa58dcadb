WITH artifacts AS (
    SELECT * FROM (
        SELECT repository, type, name, version, locations[1].path AS path FROM {{bill_artifacts}}
        UNION ALL
        SELECT repository, entry ->> 'type', entry ->> 'name', entry ->> 'version',
            entry ->> '$.locations[0].path'
        FROM (SELECT repository, unnest(document -> '$.artifacts[*]') AS entry FROM {{printed_bills}})
    )
    WHERE repository NOT IN (SELECT repository FROM {{checked_reports}})
), places AS (
    SELECT repository, type AS ecosystem, name AS package_name,
        coalesce(version, '') AS installed_version, min(nullif(path, '')) AS path
    FROM artifacts GROUP BY ALL
), dates AS (
    SELECT repository, max(written_at) AS written_at
    FROM (FROM {{bills}} UNION ALL BY NAME FROM {{printed_bills}}) GROUP BY ALL
), mined AS (
    SELECT *, 'log' AS origin FROM {{sarif_findings}} WHERE repository IN {{active_repositories}}
    UNION ALL
    SELECT *, 'cache' FROM {{dependency_findings}} WHERE repository IN (SELECT repository FROM dates)
    UNION ALL
    SELECT vulnerability_id, 'dependency', 'grype', repository, coalesce(path, 'unknown'),
        found.severity, coalesce(description, ''), cwe_ids[1], found.package_name,
        installed_version, fixed_version, written_at, 'scan'
    FROM {{artifact_matches}} AS found
    JOIN places USING (repository, ecosystem, package_name, installed_version)
    JOIN dates USING (repository)
    JOIN {{current_advisories}} USING (vulnerability_id)
    WHERE verdict = 'affected'
), ranked AS (
    SELECT *, coalesce(list_position(['critical', 'high', 'medium', 'low'], severity), 5) - 1
        AS severity_rank
    FROM mined
)
SELECT * EXCLUDE (origin),
    rank() OVER (ORDER BY severity_rank, repository, vulnerability_id) AS position, origin
FROM ranked
