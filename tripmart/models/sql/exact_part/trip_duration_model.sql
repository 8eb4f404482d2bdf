SELECT linha, day, (departure // 60)::INTEGER AS hour,
       count(*) AS trips, avg(minutes) AS actual_minutes
FROM trip
WHERE linha IS NOT NULL AND ocorrencia IS NULL AND minutes > 0 AND day >= DATE '2025-09-01'
GROUP BY ALL
