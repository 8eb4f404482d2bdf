WITH keys AS (
    SELECT 'mapa_controle_operacional' AS table_name, sk_data AS key FROM trip
    UNION ALL SELECT 'empresa_operadora', as_integer(tipo_de_dia) FROM empresa_operadora
    UNION ALL SELECT 'interrupcao_viagem', as_integer(codigo_evento) FROM codigo_interrupcao_viagem
    UNION ALL SELECT 'tipo_dia', as_integer(tipo_de_dia) FROM tipo_dia
)
SELECT table_name, count(keys.table_name) AS row_count,
       count(keys.table_name) - count(key) AS null_keys,
       count(DISTINCT key) AS distinct_keys, min(key) AS min_key, max(key) AS max_key
FROM (VALUES ('mapa_controle_operacional'), ('empresa_operadora'), ('interrupcao_viagem'),
             ('tipo_dia')) AS published (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
