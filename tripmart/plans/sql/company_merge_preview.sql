SELECT coalesce(t.codigo_empresa, s.codigo_empresa) AS codigo_empresa,
       CASE WHEN t.sk_empresa IS NULL THEN 'insert'
            WHEN s.sk_empresa IS NULL THEN if(t.sk_empresa = -1, 'protect', 'delete')
            WHEN t.nome_empresa IS NOT DISTINCT FROM s.nome_empresa THEN 'same'
            ELSE 'rename' END AS action,
       t.sk_empresa AS old_key, t.nome_empresa AS old_name, s.nome_empresa AS new_name
FROM dim_empresa_anterior AS t
FULL JOIN members AS s ON s.codigo_empresa = t.codigo_empresa
