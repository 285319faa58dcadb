WITH loaded AS {{dataset_load}}, steps AS {{dataset_steps}}, covers AS (
    SELECT file_name, repository, type FROM loaded
    UNION
    SELECT file_name, repo_name,
        CASE step_name WHEN 'grype' THEN 'dependency' WHEN 'codeql_analyze' THEN 'codeql' END
    FROM steps WHERE status = 'success'
), winners AS (
    SELECT file_name, repository, type
    FROM covers JOIN dataset_files USING (file_name)
    ANTI JOIN (SELECT file_name, repo_name AS repository FROM steps WHERE status = 'failed')
        USING (file_name, repository)
    QUALIFY row_number() OVER (
        PARTITION BY repository, type ORDER BY written_at DESC, file_name DESC) = 1
)
SELECT * FROM loaded SEMI JOIN winners USING (file_name, repository, type)
