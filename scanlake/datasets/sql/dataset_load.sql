SELECT file_name, row_index, (item ->> 'vulnerability_id') AS vulnerability_id,
    (item ->> 'type') AS type, (item ->> 'source_tool') AS source_tool,
    (item ->> 'repository') AS repository, (item ->> 'location') AS location,
    (item ->> 'severity') AS severity, (item ->> 'description') AS description,
    (item ->> 'cwe_id') AS cwe_id, (item ->> 'package_name') AS package_name,
    (item ->> 'installed_version') AS installed_version,
    (item ->> 'fixed_version') AS fixed_version, {{iso_time}} AS detected_at
FROM (
    SELECT *, (item ->> 'detected_at') AS iso
    FROM (
        SELECT file_name, generate_subscripts(items, 1) - 1 AS row_index, unnest(items) AS item
        FROM {{shaped_datasets}}
    )
)
