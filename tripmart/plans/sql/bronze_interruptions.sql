SELECT fields[list_position(dataset_names, 'codigo_evento')] AS codigo_evento,
       fields[list_position(dataset_names, 'codigo_viagem')] AS codigo_viagem,
       fields[list_position(dataset_names, 'descricao')] AS descricao,
       TIMESTAMP '2026-02-20 12:00:00' AS processing_timestamp
FROM csv_rows
WHERE dataset = 'codigo_interrupcao_viagem'
