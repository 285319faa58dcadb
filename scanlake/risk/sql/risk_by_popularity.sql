WITH banded AS (
    SELECT repository,
        CASE WHEN max(stars) IS NULL THEN 'unknown' WHEN max(stars) < 10 THEN 'under_10'
            WHEN max(stars) < 100 THEN 'under_100' WHEN max(stars) < 1000 THEN 'under_1000'
            ELSE '1000_up' END AS band
    FROM {{named_entries}} GROUP BY repository
), in_every_run AS (
    SELECT *, unnest((SELECT list(DISTINCT run_date) FROM findings)) AS run_date FROM banded
), exposed AS (
    SELECT run_date, repository, count(*) AS n
    FROM findings WHERE lower(severity) IN ('critical', 'high') GROUP BY ALL
)
SELECT run_date, band, count(*) AS n_repos, count(n) AS n_exposed,
    coalesce(sum(n), 0)::BIGINT AS n_priority, count(n) / count(*) AS exposed_share
FROM in_every_run LEFT JOIN exposed USING (run_date, repository) GROUP BY ALL
