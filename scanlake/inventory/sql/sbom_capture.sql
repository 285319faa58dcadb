SELECT call_id, repo_name, if(method IS NULL, 'failed', 'success') AS status, method,
    CASE WHEN method IS NULL THEN if(regexp_matches(stdout, '[^ \t\r\n]'), 'invalid', 'empty') END
        AS reason,
    length(document) AS n_chars,
    CASE WHEN json_type(document, '$.artifacts') = 'ARRAY'
        THEN json_array_length(document, '$.artifacts')::BIGINT END AS n_artifacts
FROM {{recovered_output}}
