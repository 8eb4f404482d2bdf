WITH spine AS (
    SELECT linha, unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT linha, date_trunc('month', day)::DATE AS month FROM line_days)
)
SELECT s.linha, s.day, coalesce(sum(trips) FILTER (d.day = s.day), 0)::BIGINT AS trips,
       coalesce(sum(trips) FILTER (d.day > s.day - 7), 0) / 7 AS avg_7d,
       coalesce(sum(trips) FILTER (month(d.day) = month(s.day)), 0)::BIGINT AS month_to_date
FROM spine AS s
LEFT JOIN line_days AS d ON d.linha = s.linha AND d.day BETWEEN s.day - 30 AND s.day
GROUP BY s.linha, s.day
