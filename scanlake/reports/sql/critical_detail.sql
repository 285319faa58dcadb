SELECT run_date,
    row_number() OVER (PARTITION BY run_date
        ORDER BY repository, vulnerability_id, location, description, package_name) - 1
        AS row_index,
    * EXCLUDE (run_date)
FROM (
    SELECT run_date, vulnerability_id, repository, location,
        coalesce(description, 'N/A') AS description, coalesce(package_name, 'N/A') AS package_name
    FROM (
        SELECT DISTINCT run_date, vulnerability_id, repository, location, description, package_name
        FROM findings WHERE lower(severity) = 'critical'
    )
)
