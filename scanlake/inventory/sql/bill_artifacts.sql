-- One row per artifact of every bill.
SELECT file_name, repository, artifact_index, artifact IS NOT NULL AS present, artifact.*
FROM (
    SELECT file_name, repository,
        generate_subscripts(artifacts, 1) - 1 AS artifact_index, unnest(artifacts) AS artifact
    FROM {{bills}}
)
