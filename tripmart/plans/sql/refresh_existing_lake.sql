SELECT sk_empresa, coalesce(a.codigo_empresa, b.codigo_empresa) AS codigo_empresa,
       CASE WHEN b.sk_empresa IS NULL THEN 'added' WHEN a.sk_empresa IS NULL THEN 'removed'
            ELSE 'kept' END AS status,
       b.nome_empresa AS name_before, a.nome_empresa AS name_after,
       (SELECT count(*) FROM trip AS t WHERE t.sk_empresa = b.sk_empresa) AS trips_before,
       (SELECT count(*) FROM delivered_fact AS f WHERE f.sk_empresa = a.sk_empresa) AS trips_after
FROM dimension AS b
FULL JOIN delivered_dimension AS a USING (sk_empresa)
