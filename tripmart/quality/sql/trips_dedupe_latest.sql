SELECT viagem, linha, empresa_operadora, tipo_dia, veiculo, saida, chegada, extensao,
       total_usuarios, ocorrencia, justificativa, data_fechamento, observacao
FROM parsed_trips
QUALIFY row_number() OVER (
    PARTITION BY viagem, linha, veiculo, saida
    ORDER BY closed_at DESC NULLS LAST, empresa_operadora NULLS LAST, tipo_dia NULLS LAST,
             chegada NULLS LAST, extensao NULLS LAST, total_usuarios NULLS LAST,
             ocorrencia NULLS LAST, justificativa NULLS LAST, data_fechamento NULLS LAST,
             observacao NULLS LAST) = 1
