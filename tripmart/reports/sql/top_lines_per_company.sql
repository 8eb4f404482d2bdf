SELECT month, codigo_empresa,
       (row_number() OVER (PARTITION BY month, codigo_empresa ORDER BY trips DESC, linha))::INTEGER
           AS position,
       linha, trips, trips / sum(trips) OVER (PARTITION BY month, codigo_empresa) AS share
FROM (SELECT month, codigo_empresa, linha, count(*) AS trips
      FROM trip WHERE day IS NOT NULL AND linha IS NOT NULL GROUP BY ALL)
QUALIFY position <= 3
