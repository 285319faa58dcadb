-- The last declaration of each rule in each run.
SELECT file_name, run_no, (rule ->> 'id') AS rule_id, arg_max(rule, rule_no) AS rule
FROM (
    SELECT file_name, run_no, generate_subscripts(rules, 1) AS rule_no, unnest(rules) AS rule
    FROM (SELECT *, json_extract(run, '$.tool.driver.rules[*]') AS rules FROM {{log_runs}})
)
WHERE (rule ->> 'id') <> ''
GROUP BY ALL
