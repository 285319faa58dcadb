-- The listed repositories whose latest clone, if any, did not fail.
SELECT DISTINCT repository FROM {{named_entries}}
WHERE repository NOT IN (
    SELECT repo_name FROM {{checked_calls}} WHERE step_name = 'clone' AND latest AND failed)
