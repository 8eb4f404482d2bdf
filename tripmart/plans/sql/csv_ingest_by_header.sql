SELECT file_name,
       fields[list_position(names, 'viagem')] AS viagem,
       fields[list_position(names, 'linha')] AS linha,
       fields[list_position(names, 'empresa_operadora')] AS empresa_operadora,
       fields[list_position(names, 'tipo_dia')] AS tipo_dia,
       fields[list_position(names, 'veiculo')] AS veiculo,
       fields[list_position(names, 'saida')] AS saida,
       fields[list_position(names, 'chegada')] AS chegada,
       fields[list_position(names, 'extensao')] AS extensao,
       fields[list_position(names, 'total_usuarios')] AS total_usuarios,
       fields[list_position(names, 'ocorrencia')] AS ocorrencia,
       fields[list_position(names, 'justificativa')] AS justificativa,
       fields[list_position(names, 'data_fechamento')] AS data_fechamento,
       fields[list_position(names, 'observacao')] AS observacao
FROM csv_rows
WHERE dataset = 'mapa_controle_operacional'
