SELECT linha, veiculo, start_ts, count(*) AS trips, count(*) FILTER (has_failed) AS failed
FROM trip
WHERE linha IS NOT NULL AND veiculo IS NOT NULL AND start_ts >= TIMESTAMP '2025-09-01'
GROUP BY ALL
