WITH printed AS (
    SELECT repo_name AS repository, document FROM {{recovered_output}}
    WHERE json_type(document, '$.artifacts') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY started_at DESC, call_id DESC) = 1
), fresh AS (
    SELECT repository, (item ->> 'type') AS ecosystem, (item ->> 'name') AS package_name,
        list_sort(list(DISTINCT coalesce(item ->> 'version', ''))) AS versions
    FROM (SELECT repository, unnest(json_extract(document, '$.artifacts[*]')) AS item FROM printed)
    GROUP BY ALL
), saved AS (
    SELECT repository, type AS ecosystem, name AS package_name,
        list_sort(list(DISTINCT coalesce(version, ''))) AS versions
    FROM {{bill_artifacts}} WHERE repository IN (SELECT repository FROM printed) GROUP BY ALL
)
SELECT repository, ecosystem, package_name,
    CASE WHEN saved.versions IS NULL THEN 'added' WHEN fresh.versions IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    coalesce(saved.versions, []) AS old_versions, coalesce(fresh.versions, []) AS new_versions
FROM saved FULL JOIN fresh USING (repository, ecosystem, package_name)
WHERE ecosystem IS NOT NULL AND package_name IS NOT NULL
    AND saved.versions IS DISTINCT FROM fresh.versions
