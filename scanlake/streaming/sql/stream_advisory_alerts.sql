SELECT vulnerability_id, repository, revision_id, matches.severity, count(*) AS n_packages
FROM {{match_advisories}} matches JOIN {{current_advisories}} USING (vulnerability_id)
WHERE verdict = 'affected' GROUP BY ALL
