SELECT day, linha, veiculo, codigo_empresa, count(*) AS trips
FROM trip
WHERE sk_empresa = -1 OR day IS NULL OR day >= DATE '2025-09-01'
GROUP BY ALL
