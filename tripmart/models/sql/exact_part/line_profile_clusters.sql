SELECT linha, sum(n)::BIGINT AS trips, first(hour ORDER BY n DESC, hour) AS peak_hour
FROM (SELECT linha, (departure // 60)::INTEGER AS hour, count(*) AS n
      FROM trip WHERE linha IS NOT NULL AND departure IS NOT NULL GROUP BY ALL)
GROUP BY linha
HAVING sum(n) >= 50
