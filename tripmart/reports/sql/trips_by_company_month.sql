SELECT codigo_empresa, nome_empresa,
       CASE WHEN in_calendar THEN strftime(day, '%m/%Y') END AS mes_ano, count(*) AS trips
FROM trip JOIN dimension USING (codigo_empresa)
GROUP BY ALL
