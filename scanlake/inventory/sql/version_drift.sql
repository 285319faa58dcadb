WITH uses AS (
    SELECT type AS ecosystem, lower(name) AS package_name, file_name, version,
        {{plain_version}} AS sort_key
    FROM {{bill_artifacts}} WHERE type IS NOT NULL AND name IS NOT NULL
)
SELECT ecosystem, package_name, count(DISTINCT file_name) AS n_bills,
    count(DISTINCT version) AS n_versions, min(version) FILTER (sort_key = top) AS newest_version,
    count(DISTINCT file_name) FILTER (sort_key < top) AS n_behind
FROM (SELECT *, max(sort_key) OVER (PARTITION BY ecosystem, package_name) AS top FROM uses)
GROUP BY ALL
