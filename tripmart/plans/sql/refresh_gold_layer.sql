SELECT sk_data, CASE WHEN in_calendar THEN day END AS data, count(*) AS trips,
       count(*) FILTER (sk_empresa = -1) AS unknown_trips,
       count(DISTINCT nullif(sk_empresa, -1)) AS companies
FROM trip
GROUP BY ALL
