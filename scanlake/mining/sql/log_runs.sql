-- The runs of the sound static-analysis logs.
SELECT file_name, repository, written_at,
    generate_subscripts(runs, 1) AS run_no, unnest(runs) AS run
FROM (SELECT *, json_extract(doc, '$.runs[*]') AS runs FROM {{checked_logs}})
