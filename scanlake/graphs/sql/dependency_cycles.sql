WITH reach AS {{bill_paths}}, mutual AS (
    SELECT file_name, id, min(start) AS group_id, count(*) AS group_size
    FROM (SELECT file_name, start, id FROM reach INTERSECT SELECT file_name, id, start FROM reach)
    GROUP BY ALL
)
SELECT file_name, id AS artifact_id, name AS package_name, group_id, group_size
FROM mutual JOIN {{bill_nodes}} USING (file_name, id) WHERE group_size > 1
