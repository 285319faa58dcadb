-- Every static-analysis log with the reason why it is broken, or else with its JSON as doc.
WITH logs AS (
    SELECT *, CASE WHEN json_valid(content) THEN content ELSE 'null' END AS j FROM sarif_logs
), checked AS (
    SELECT *, CASE
        WHEN regexp_full_match(coalesce(content, ''), '[ \t\r\n]*') THEN 'empty'
        WHEN NOT json_valid(content) THEN 'invalid_json'
        WHEN json_type(j) <> 'OBJECT'
            OR NOT list_has_all(['ARRAY', 'NULL'], flatten([
                [json_type(j, '$.runs')],
                json_type(j, '$.runs[*].tool.driver.rules'),
                json_type(j, '$.runs[*].tool.driver.rules[*].properties.tags'),
                json_type(j, '$.runs[*].results'),
                json_type(j, '$.runs[*].results[*].locations')]))
            OR NOT list_has_all(['OBJECT', 'NULL'], flatten([
                json_type(j, '$.runs[*]'),
                json_type(j, '$.runs[*].tool'),
                json_type(j, '$.runs[*].tool.driver'),
                json_type(j, '$.runs[*].tool.driver.rules[*]'),
                json_type(j, '$.runs[*].tool.driver.rules[*].defaultConfiguration'),
                json_type(j, '$.runs[*].tool.driver.rules[*].properties'),
                json_type(j, '$.runs[*].results[*]'),
                json_type(j, '$.runs[*].results[*].message'),
                json_type(j, '$.runs[*].results[*].locations[*]'),
                json_type(j, '$.runs[*].results[*].locations[*].physicalLocation'),
                json_type(j, '$.runs[*].results[*].locations[*].physicalLocation.artifactLocation'),
                json_type(j, '$.runs[*].results[*].locations[*].physicalLocation.region')]))
            OR NOT list_has_all(['BIGINT', 'UBIGINT', 'NULL'],
                json_type(j, '$.runs[*].results[*].locations[*].physicalLocation.region.startLine'))
        THEN 'wrong_shape'
    END AS reason
    FROM logs
)
SELECT file_name, regexp_replace(file_name, '\.[^.]*$', '') AS repository, written_at, content,
    reason, CASE WHEN reason IS NULL THEN j END AS doc
FROM checked
