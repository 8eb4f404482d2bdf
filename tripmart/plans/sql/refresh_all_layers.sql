SELECT sk_data, sk_empresa, codigo_linha, nome_empresa,
       CASE WHEN year(day) BETWEEN 2000 AND 2040 THEN strftime(day, '%m/%Y') END AS mes_ano,
       count(*) AS trips
FROM delivered_fact JOIN delivered_dimension USING (sk_empresa)
GROUP BY ALL
