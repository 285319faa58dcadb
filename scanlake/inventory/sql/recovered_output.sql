-- Each clean exit of the bill tool with the JSON found in its output, and how it was found.
WITH cleaned AS (
    SELECT DISTINCT call_id, repo_name, started_at, stdout, trim(replace(
        regexp_replace(stdout, '\x1b\[[0-9;?]*[ -/]*[@-~]', '', 'g'), chr(65279), ''), E' \t\r\n')
        AS whole
    FROM tool_calls WHERE step_name = 'syft' AND exit_code = 0
), tried AS (
    SELECT *, [whole, regexp_extract(whole, '(?s)\{.*\}'), regexp_extract(whole, '(?s)\[.*\]')]
        AS candidates
    FROM cleaned
), chosen AS (
    SELECT *, list_position(list_transform(candidates, lambda c: json_valid(c)), true) AS choice
    FROM tried
)
SELECT call_id, repo_name, started_at, stdout,
    ['whole', 'object', 'array'][choice] AS method, candidates[choice] AS document
FROM chosen
