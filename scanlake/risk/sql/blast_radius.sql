SELECT run_date, vulnerability_id, count(*) AS n_findings, count(DISTINCT repository) AS n_repos,
    count(DISTINCT (repository, location)) AS n_places, n_repos / max(in_run) AS repo_share,
    {{worst_severity}} AS worst_severity,
    first(repository ORDER BY in_repository DESC, repository) AS top_repository
FROM (
    SELECT *, count(DISTINCT repository) OVER (PARTITION BY run_date) AS in_run,
        count(*) OVER (PARTITION BY run_date, vulnerability_id, repository) AS in_repository
    FROM findings
)
GROUP BY run_date, vulnerability_id
