SELECT type AS ecosystem, language, count(*) AS n_artifacts, count(DISTINCT name) AS n_packages,
    count(DISTINCT file_name) AS n_bills, count({{plain_version}}) AS n_plain,
    count(*) FILTER (regexp_full_match(version, '[0-9a-f]{40}')) AS n_commit,
    n_artifacts - n_plain - n_commit AS n_other
FROM {{bill_artifacts}} WHERE present GROUP BY type, language
