SELECT file_name, artifact_index, repository, id AS artifact_id, name AS package_name, version,
    type AS ecosystem, language, purl, found_by,
    coalesce(nullif(locations[1].path, ''), 'unknown') AS location
FROM {{bill_artifacts}}
