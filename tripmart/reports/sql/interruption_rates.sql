SELECT month, codigo_empresa, count(*) AS trips,
       count(*) FILTER (ocorrencia = 'VN') AS not_run,
       count(*) FILTER (ocorrencia = 'VI') AS interrupted,
       count(*) FILTER (ocorrencia NOT IN ('VN', 'VI')) AS undecoded,
       count(*) FILTER (has_failed) / count(*) AS failure_rate
FROM trip
GROUP BY month, codigo_empresa
