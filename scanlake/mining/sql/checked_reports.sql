-- Every dependency report with the reason why it is broken, or else with its JSON as doc.
WITH reports AS (
    SELECT *, CASE WHEN json_valid(content) THEN content ELSE 'null' END AS j FROM grype_reports
), checked AS (
    SELECT *, CASE
        WHEN regexp_full_match(coalesce(content, ''), '[ \t\r\n]*') THEN 'empty'
        WHEN NOT json_valid(content) THEN 'invalid_json'
        WHEN json_type(j) <> 'OBJECT'
            OR NOT list_has_all(['ARRAY', 'NULL'], flatten([
                [json_type(j, '$.matches')],
                json_type(j, '$.matches[*].vulnerability.cweIds'),
                json_type(j, '$.matches[*].vulnerability.fix.versions'),
                json_type(j, '$.matches[*].artifact.locations')]))
            OR NOT list_has_all(['OBJECT', 'NULL'], flatten([
                json_type(j, '$.matches[*]'),
                json_type(j, '$.matches[*].vulnerability'),
                json_type(j, '$.matches[*].vulnerability.fix'),
                json_type(j, '$.matches[*].artifact'),
                json_type(j, '$.matches[*].artifact.locations[*]')]))
        THEN 'wrong_shape'
    END AS reason
    FROM reports
)
SELECT file_name, regexp_replace(file_name, '\.[^.]*$', '') AS repository, written_at, content,
    reason, CASE WHEN reason IS NULL THEN j END AS doc
FROM checked
