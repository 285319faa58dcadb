-- The fewest steps from each node of a bill to each node that it reaches, itself included.
WITH RECURSIVE links AS {{bill_dependencies}},
paths (file_name, start, id, steps) USING KEY (file_name, start, id) AS (
    SELECT file_name, id, id, 0 FROM {{bill_nodes}}
    UNION ALL
    SELECT DISTINCT p.file_name, p.start, links.parent, p.steps + 1
    FROM paths p JOIN links ON links.file_name = p.file_name AND links.child = p.id
    ANTI JOIN recurring.paths known
        ON known.file_name = p.file_name AND known.start = p.start AND known.id = links.parent
)
SELECT *, NOT EXISTS (FROM links WHERE links.file_name = paths.file_name AND parent = start)
    AS from_direct
FROM paths
