SELECT fields[list_position(dataset_names, 'viagem')] AS viagem,
       fields[list_position(dataset_names, 'linha')] AS linha,
       fields[list_position(dataset_names, 'empresa_operadora')] AS empresa_operadora,
       fields[list_position(dataset_names, 'tipo_dia')] AS tipo_dia,
       fields[list_position(dataset_names, 'veiculo')] AS veiculo,
       fields[list_position(dataset_names, 'saida')] AS saida,
       fields[list_position(dataset_names, 'chegada')] AS chegada,
       fields[list_position(dataset_names, 'extensao')] AS extensao,
       fields[list_position(dataset_names, 'total_usuarios')] AS total_usuarios,
       fields[list_position(dataset_names, 'ocorrencia')] AS ocorrencia,
       fields[list_position(dataset_names, 'justificativa')] AS justificativa,
       fields[list_position(dataset_names, 'data_fechamento')] AS data_fechamento,
       fields[list_position(dataset_names, 'observacao')] AS observacao,
       TIMESTAMP '2026-02-20 12:00:00' AS processing_timestamp
FROM csv_rows
WHERE dataset = 'mapa_controle_operacional'
