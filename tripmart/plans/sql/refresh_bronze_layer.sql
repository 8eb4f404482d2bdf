SELECT dataset, '2026-02-20T12-00-00Z' AS run_id, count(*) FILTER (NOT is_header) AS row_count,
       array_to_string(any_value(dataset_names), ';') || ';processing_timestamp' AS column_names
FROM csv_lines JOIN csv_headers USING (dataset, file_name)
WHERE dataset IN ('codigo_interrupcao_viagem', 'empresa_operadora', 'mapa_controle_operacional',
                  'tipo_dia')
GROUP BY dataset
