WITH levels AS (
    SELECT rule_id, coalesce(rule ->> '$.defaultConfiguration.level', 'warning') AS level,
        count(*) AS n
    FROM {{log_rules}} GROUP BY ALL
), declared AS (
    SELECT rule_id, sum(n)::BIGINT AS n_declared, first(level ORDER BY n DESC, level) AS usual_level
    FROM levels GROUP BY ALL
), fired AS (
    SELECT rule_id, count(*) AS n_results, count(*) - count(rule) AS n_undeclared,
        count(DISTINCT file_name) AS n_logs_hit
    FROM {{log_results}} GROUP BY ALL
)
SELECT rule_id, coalesce(n_declared, 0) AS n_declared, coalesce(n_results, 0) AS n_results,
    coalesce(n_undeclared, 0) AS n_undeclared, coalesce(n_logs_hit, 0) AS n_logs_hit, usual_level
FROM declared FULL JOIN fired USING (rule_id)
