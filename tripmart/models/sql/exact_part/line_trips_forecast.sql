SELECT linha, day, coalesce(trips, 0) AS actual_trips
FROM (SELECT linha, DATE '2025-09-01' + unnest(range(30))::INTEGER AS day
      FROM (SELECT DISTINCT linha FROM line_days WHERE day < DATE '2025-09-01'))
LEFT JOIN line_days USING (linha, day)
