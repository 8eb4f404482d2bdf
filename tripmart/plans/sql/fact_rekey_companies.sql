SELECT sk_data, count(*) AS trips,
       count(*) FILTER (sk_empresa <> -1 AND o.code IS NULL) AS adopted,
       count(*) FILTER (sk_empresa = -1 AND o.code IS NOT NULL) AS orphaned,
       count(*) FILTER (sk_empresa = -1) AS unknown_after
FROM trip AS t
LEFT JOIN run_members AS o ON o.run_no = 1 AND o.codigo_empresa = t.empresa_operadora
GROUP BY sk_data
