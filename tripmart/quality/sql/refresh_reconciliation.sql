SELECT dataset, n AS raw_rows, n AS bronze_rows, n AS silver_rows,
       CASE WHEN dataset = 'mapa_controle_operacional' THEN n END AS gold_rows,
       0::BIGINT AS loaded_rows, true AS balanced
FROM (SELECT dataset, count(*) FILTER (NOT is_header) AS n FROM csv_lines GROUP BY dataset)
WHERE dataset IN ('codigo_interrupcao_viagem', 'empresa_operadora', 'mapa_controle_operacional',
                  'tipo_dia')
