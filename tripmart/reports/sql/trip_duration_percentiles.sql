SELECT linha, (departure // 60)::INTEGER AS hour, count(*) AS trips, avg(minutes) AS mean_minutes,
       quantile_cont(minutes::DOUBLE, 0.5) AS p50_minutes,
       quantile_cont(minutes::DOUBLE, 0.9) AS p90_minutes
FROM trip
WHERE linha IS NOT NULL AND ocorrencia IS NULL AND minutes > 0
GROUP BY ALL
