SELECT *, (gap_end - gap_start + 1)::INTEGER AS gap_days,
       len(list_filter(generate_series(gap_start, gap_end, INTERVAL 1 DAY),
                       lambda d: isodow(d) <= 5))::INTEGER AS gap_weekdays
FROM (SELECT linha, day + 1 AS gap_start,
             lead(day) OVER (PARTITION BY linha ORDER BY day) - 1 AS gap_end
      FROM line_days WHERE year(day) BETWEEN 2000 AND 2040)
WHERE gap_end - gap_start + 1 >= 3
