WITH RECURSIVE uses AS (SELECT DISTINCT repository, name FROM {{bill_artifacts}}),
exposed (repository, hops, nearest_source) USING KEY (repository) AS (
    SELECT DISTINCT repository, 0, repository
    FROM {{dependency_findings}} WHERE severity = 'critical'
    UNION ALL
    SELECT uses.repository, min(used.hops) + 1, min(used.nearest_source)
    FROM uses JOIN exposed used ON used.repository = uses.name
    ANTI JOIN recurring.exposed known ON known.repository = uses.repository
    GROUP BY uses.repository
)
SELECT * FROM exposed
