SELECT type, severity, count(closed_on) AS n_closed, count(*) - count(closed_on) AS n_open,
    count(*) FILTER (episode > 1) AS n_reopened, avg(closed_on - opened_on) AS mean_days,
    quantile_disc(closed_on - opened_on, 0.5) AS median_days,
    quantile_disc(closed_on - opened_on, 0.9) AS p90_days,
    avg((SELECT max(run_date) FROM step_results) - opened_on) FILTER (closed_on IS NULL)
        AS mean_open_days
FROM {{finding_episodes}} GROUP BY type, severity
