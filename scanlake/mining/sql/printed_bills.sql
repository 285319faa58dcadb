-- The latest recovered output of each active repository that has no saved bill.
SELECT repo_name AS repository, started_at AS written_at, document,
    coalesce(json_type(document, '$.artifacts') = 'ARRAY', false) AS readable
FROM {{recovered_output}}
WHERE document IS NOT NULL AND repo_name IN {{active_repositories}}
    AND repo_name NOT IN (SELECT repository FROM {{bills}})
QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY started_at DESC, call_id DESC) = 1
