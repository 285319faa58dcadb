WITH targets AS (
    SELECT * FROM (
        SELECT file_name, id, 'package' AS kind, name, 1 AS turn, artifact_index AS place
        FROM {{bill_artifacts}}
        UNION ALL
        SELECT file_name, unnest(files).id, 'file', unnest(files).path, 2,
            generate_subscripts(files, 1)
        FROM sboms
        UNION ALL
        SELECT file_name, source_id, 'source', NULL, 3, 0 FROM sboms
    )
    QUALIFY row_number() OVER (PARTITION BY file_name, id ORDER BY turn, place) = 1
), links AS (
    SELECT file_name, generate_subscripts(relationships, 1) - 1 AS edge_index,
        unnest(relationships) AS link
    FROM sboms
)
SELECT links.file_name, edge_index, link.parent AS parent, link.child AS child, link.type AS type,
    coalesce(p.kind, 'missing') AS parent_kind, p.name AS parent_name,
    coalesce(c.kind, 'missing') AS child_kind, c.name AS child_name
FROM links
LEFT JOIN targets p ON p.file_name = links.file_name AND p.id = link.parent
LEFT JOIN targets c ON c.file_name = links.file_name AND c.id = link.child
