SELECT run_date, repository, count(*) FILTER (severity = 'critical') AS n_critical,
    count(*) FILTER (severity = 'high') AS n_high,
    count(*) FILTER (severity = 'medium') AS n_medium,
    count(*) FILTER (severity = 'low') AS n_low,
    count(*) - n_critical - n_high - n_medium - n_low AS n_other, count(*) AS n_total
FROM findings WHERE severity IS NOT NULL GROUP BY run_date, repository
