SELECT CASE WHEN ano IS NULL THEN 'total' WHEN trimestre IS NULL THEN 'year'
            WHEN mes IS NULL THEN 'quarter' ELSE 'month' END AS period,
       coalesce(company, 'ALL') AS codigo_empresa, ano, trimestre, mes,
       count(*) AS trips, count(DISTINCT linha) AS lines
FROM (SELECT codigo_empresa AS company, linha, year(day)::INTEGER AS ano,
             quarter(day)::INTEGER AS trimestre, month(day)::INTEGER AS mes
      FROM trip WHERE in_calendar)
GROUP BY ROLLUP (company), ROLLUP (ano, trimestre, mes)
HAVING count(*) > 0
