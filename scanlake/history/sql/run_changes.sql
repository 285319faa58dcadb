WITH held AS (
    SELECT repository, run_date,
        list(DISTINCT to_json([type, vulnerability_id, location, package_name])::TEXT) AS issues
    FROM findings GROUP BY ALL
), compared AS (
    SELECT scan.*, coalesce(now.issues, []) AS present, coalesce(earlier.issues, []) AS past
    FROM {{good_scans}} scan
    LEFT JOIN held now ON now.repository = scan.repository AND now.run_date = scan.run_date
    LEFT JOIN held earlier
        ON earlier.repository = scan.repository AND earlier.run_date = scan.previous_run
)
SELECT repository, run_date, previous_run, len(present) - kept AS n_new, kept AS n_persisting,
    len(past) - kept AS n_resolved
FROM (SELECT *, len(list_intersect(present, past)) AS kept FROM compared)
