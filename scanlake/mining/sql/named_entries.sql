-- The manifest entries whose path gives a repository name.
SELECT * FROM (SELECT regexp_extract(path, '([^/]+)/*$', 1) AS repository, url, stars FROM repos)
WHERE repository <> ''
