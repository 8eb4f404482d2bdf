SELECT fields[list_position(dataset_names, 'tipo_de_dia')] AS tipo_de_dia,
       fields[list_position(dataset_names, 'descricao')] AS descricao,
       TIMESTAMP '2026-02-20 12:00:00' AS processing_timestamp
FROM csv_rows
WHERE dataset = 'empresa_operadora'
