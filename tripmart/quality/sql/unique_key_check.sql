SELECT *, total_rows = distinct_keys AS passed
FROM (
    SELECT 'dim_key' AS check_name, count(*) AS total_rows,
           count(DISTINCT [sk_empresa]) AS distinct_keys
    FROM dim_empresa_anterior
    UNION ALL
    SELECT 'dim_code', count(*), count(DISTINCT [codigo_empresa]) FROM dim_empresa_anterior
    UNION ALL
    SELECT 'company_code', count(*), count(DISTINCT [tipo_de_dia]) FROM empresa_operadora
    UNION ALL
    SELECT 'trip_key', count(*), count(DISTINCT [viagem, linha, veiculo, saida])
    FROM mapa_controle_operacional
    UNION ALL
    SELECT 'file_key', count(*), count(DISTINCT [dataset, run_id, file_name]) FROM bronze_files
)
