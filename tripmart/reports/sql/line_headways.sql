WITH times AS (
    SELECT DISTINCT linha, day, departure FROM trip
    WHERE linha IS NOT NULL AND start_ts IS NOT NULL AND ocorrencia IS DISTINCT FROM 'VN'
),
spaced AS (
    SELECT *, departure - lag(departure) OVER (PARTITION BY linha, day ORDER BY departure) AS headway
    FROM times
)
SELECT linha, day, count(*)::INTEGER AS departures, avg(headway) AS mean_headway,
       max(headway) AS max_headway, sum(headway * headway) / (2 * sum(headway)) AS mean_wait
FROM spaced
GROUP BY linha, day
HAVING count(*) >= 2
