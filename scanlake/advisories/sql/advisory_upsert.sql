SELECT vulnerability_id, revision_id, modified_at, ecosystem, package_name, version_constraint,
    severity, n_revisions
FROM {{current_advisories}}
