SELECT d.codigo_empresa, nome_empresa, count(t.codigo_empresa) AS trips,
       count(DISTINCT linha) AS lines, count(DISTINCT day) AS active_days,
       min(day) AS first_day, max(day) AS last_day
FROM dimension AS d LEFT JOIN trip AS t ON t.codigo_empresa = d.codigo_empresa
WHERE d.codigo_empresa IS NOT NULL
GROUP BY ALL
