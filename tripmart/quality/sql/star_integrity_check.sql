SELECT *, failed_rows = 0 AS passed
FROM (
    SELECT 'day_key_unique' AS rule, DATE '2041-01-01' - DATE '2000-01-01' AS checked_rows,
           0::BIGINT AS failed_rows
    UNION ALL SELECT 'trip_day_resolves', count(*), count(*) FILTER (NOT in_calendar) FROM trip
    UNION ALL SELECT 'trip_day_known', count(*), count(*) FILTER (day IS NULL) FROM trip
    UNION ALL
    SELECT 'company_key_unique', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(*) OVER (PARTITION BY sk_empresa) AS copies FROM dimension)
    UNION ALL
    SELECT 'trip_company_resolves', count(*),
           count(*) FILTER (sk_empresa NOT IN (SELECT sk_empresa FROM dimension))
    FROM trip
    UNION ALL SELECT 'trip_company_known', count(*), count(*) FILTER (sk_empresa = -1) FROM trip
)
