-- The UTC time of the ISO 8601 text in the column iso, null if it is unreadable.
CASE WHEN regexp_full_match(iso, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
    THEN try_cast(regexp_replace(iso, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - coalesce(
        try_cast(ltrim(regexp_extract(iso, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL),
        INTERVAL 0 HOUR)
END
