-- Every match of the sound reports as a finding, next to its JSON.
SELECT coalesce(item ->> '$.vulnerability.id', 'unknown') AS vulnerability_id,
    'dependency' AS type, 'grype' AS source_tool, repository,
    coalesce(nullif(item ->> '$.artifact.locations[0].path', ''), 'unknown') AS location,
    lower(coalesce(item ->> '$.vulnerability.severity', 'unknown')) AS severity,
    coalesce(item ->> '$.vulnerability.description', '') AS description,
    (item ->> '$.vulnerability.cweIds[0]') AS cwe_id,
    coalesce(item ->> '$.artifact.name', '') AS package_name,
    coalesce(item ->> '$.artifact.version', '') AS installed_version,
    (item ->> '$.vulnerability.fix.versions[0]') AS fixed_version,
    written_at AS detected_at, file_name, item
FROM (
    SELECT file_name, repository, written_at, unnest(json_extract(doc, '$.matches[*]')) AS item
    FROM {{checked_reports}}
)
