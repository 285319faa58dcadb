SELECT * FROM (
    SELECT file_name, 'no_artifacts' AS anomaly, 1::BIGINT AS n
    FROM sboms WHERE coalesce(len(artifacts), 0) = 0
    UNION ALL
    SELECT file_name, unnest(['no_name', 'no_version', 'no_location', 'repeated_id']),
        unnest([count(*) - count(nullif(name, '')), count(*) - count(nullif(version, '')),
            count(*) FILTER (coalesce(len(locations), 0) = 0), count(id) - count(DISTINCT id)])
    FROM {{bill_artifacts}} GROUP BY file_name
    UNION ALL
    SELECT file_name, unnest(['dangling_link', 'self_link']),
        unnest([count(*) FILTER ('missing' IN (parent_kind, child_kind)),
            count(*) FILTER (parent = child)])
    FROM {{sbom_edges}} GROUP BY file_name
)
WHERE n > 0
