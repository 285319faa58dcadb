SELECT run_date,
    (row_number() OVER (PARTITION BY run_date ORDER BY detected_at DESC, repository,
        package_name NULLS FIRST, severity NULLS FIRST, description NULLS FIRST))::INT AS place,
    repository, package_name, severity, description, detected_at
FROM findings QUALIFY place <= 10
