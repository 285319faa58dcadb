-- Every result with its rule, its location and its weakness tag.
WITH results AS (
    SELECT *, coalesce(result ->> 'ruleId', 'unknown') AS rule_id,
        json_extract(result, '$.locations[0].physicalLocation') AS place
    FROM (
        SELECT * EXCLUDE (run), unnest(json_extract(run, '$.results[*]')) AS result
        FROM {{log_runs}}
    )
)
SELECT file_name, repository, written_at, rule_id, result, rule,
    CASE WHEN json_array_length(result, '$.locations') > 0
        THEN coalesce(place ->> '$.artifactLocation.uri', '')
            || coalesce(':' || nullif(place ->> '$.region.startLine', '0'), '')
        ELSE 'unknown'
    END AS location,
    replace(list_filter(json_extract_string(rule, '$.properties.tags[*]'),
        lambda tag: regexp_matches(tag, '^(external/cwe/|CWE-)'))[1], 'external/cwe/', 'CWE-')
        AS cwe_id
FROM results LEFT JOIN {{log_rules}} USING (file_name, run_no, rule_id)
