WITH RECURSIVE in_force AS {{current_advisories}},
named AS (
    SELECT * FROM (SELECT vulnerability_id AS a, unnest(aliases) AS b FROM in_force)
    WHERE b IS NOT NULL
),
links AS (SELECT a, b FROM named UNION SELECT b, a FROM named),
affected AS (SELECT DISTINCT vulnerability_id, repository FROM findings WHERE type = 'dependency'),
ids (id) AS (
    SELECT a FROM links
    UNION SELECT vulnerability_id FROM in_force UNION SELECT vulnerability_id FROM affected
),
reach (id, other) AS (
    SELECT id, id FROM ids UNION SELECT id, b FROM reach JOIN links ON a = other
)
SELECT id AS vulnerability_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
    count(DISTINCT repository) AS n_repos
FROM reach LEFT JOIN affected ON affected.vulnerability_id = other GROUP BY id
