SELECT codigo_empresa, period, period_start, count(*) AS trips
FROM (SELECT codigo_empresa, unnest(['day', 'month', 'total']) AS period,
             unnest([day, month, NULL]) AS period_start
      FROM trip WHERE day IS NOT NULL AND veiculo IS NOT NULL)
GROUP BY ALL
