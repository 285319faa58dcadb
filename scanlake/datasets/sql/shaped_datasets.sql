-- Every dataset document with its shape, and its findings and summary unless it is broken.
WITH valid AS (
    SELECT file_name, CASE WHEN json_valid(content) THEN content ELSE 'null' END AS j
    FROM dataset_files
), listed AS (
    SELECT *, if(json_type(j) = 'ARRAY', json(j), json_extract(j, '$.vulnerabilities')) AS list
    FROM valid
), checked AS (
    SELECT *, json_type(list) = 'ARRAY'
        AND list_has_all(['OBJECT', 'NULL'], json_type(list, '$[*]')) AS sound
    FROM listed
)
SELECT file_name,
    CASE WHEN sound THEN if(json_type(j) = 'ARRAY', 'bare', 'wrapped') ELSE 'broken' END AS shape,
    CASE WHEN sound THEN json_extract(list, '$[*]') END AS items,
    CASE WHEN sound THEN json_extract(j, '$.summary') END AS summary
FROM checked
