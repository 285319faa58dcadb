-- The matches of the table artifacts, which the including query provides.
WITH in_force AS {{current_advisories}}, clauses AS (
    SELECT vulnerability_id, alternative, comparison, {{plain_version}} AS bound
    FROM (
        SELECT *, regexp_extract(clause, '^(<=|>=|<|>|=)') AS comparison,
            substr(clause, length(comparison) + 1) AS version
        FROM (
            SELECT *, unnest(string_split(alternative, ',')) AS clause
            FROM (
                SELECT vulnerability_id,
                    unnest(string_split(replace(coalesce(version_constraint, ''), ' ', ''), '||'))
                        AS alternative
                FROM in_force
            )
        )
    )
), met AS (
    SELECT DISTINCT repository, ecosystem, name AS package_name,
        coalesce(version, '') AS installed_version, vulnerability_id,
        lower(coalesce(severity, 'unknown')) AS severity, fix_versions[1] AS fixed_version,
        {{plain_version}} AS own
    FROM artifacts
    JOIN in_force ON type = ecosystem AND lower(name) = lower(in_force.package_name)
), tested AS (
    SELECT met.*, alternative,
        bool_or(own IS NULL OR bound IS NULL OR comparison = '') AS unclear,
        bool_and(CASE comparison WHEN '<' THEN own < bound WHEN '<=' THEN own <= bound
            WHEN '>' THEN own > bound WHEN '>=' THEN own >= bound ELSE own = bound END) AS holds
    FROM met JOIN clauses USING (vulnerability_id) GROUP BY ALL
)
SELECT repository, ecosystem, package_name, installed_version, vulnerability_id,
    if(bool_or(unclear), 'undecided', 'affected') AS verdict, severity, fixed_version
FROM tested GROUP BY ALL HAVING bool_or(unclear) OR bool_or(holds)
