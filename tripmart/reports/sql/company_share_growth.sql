WITH monthly AS (
    SELECT month, codigo_empresa, count(*) AS trips FROM trip WHERE day IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.trips / sum(m.trips) OVER (PARTITION BY m.month) AS share,
       (rank() OVER (PARTITION BY m.month ORDER BY m.trips DESC))::INTEGER AS position,
       coalesce(p.trips, 0) AS previous_trips, (m.trips - p.trips) / p.trips AS growth
FROM monthly AS m
LEFT JOIN monthly AS p
       ON p.codigo_empresa = m.codigo_empresa AND p.month + INTERVAL 1 MONTH = m.month
