SELECT repository, min(usable) AS url, count(*) AS n_entries, count(DISTINCT usable) AS n_urls,
    CASE count(DISTINCT usable) WHEN 0 THEN 'no_url' WHEN 1 THEN 'ok' ELSE 'conflict' END AS status
FROM (
    SELECT *, CASE WHEN regexp_matches(url, '[^ \t\r\n]') THEN url END AS usable
    FROM {{named_entries}}
)
GROUP BY repository
