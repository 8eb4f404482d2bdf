SELECT linha, window_start, window_start + INTERVAL 3 HOUR AS window_end,
       count(*) AS trips, count(*) FILTER (has_failed) AS failed
FROM (SELECT linha, has_failed, day + to_hours(departure // 60 - unnest([0, 1, 2])) AS window_start
      FROM trip WHERE linha IS NOT NULL AND start_ts IS NOT NULL)
GROUP BY linha, window_start
HAVING failed >= 2 AND 4 * failed >= trips
