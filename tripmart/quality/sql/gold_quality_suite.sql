SELECT state, count(*) AS total_rows, count(DISTINCT sk_empresa) AS distinct_keys,
       count(*) = count(DISTINCT sk_empresa) AS passed
FROM (SELECT 'first_load' AS state, sk_empresa FROM dimension
      UNION ALL SELECT 'merged', sk_empresa FROM synchronised)
GROUP BY state
