SELECT viagem, linha, veiculo, saida, closed_at,
       empresa_operadora, chegada, total_usuarios, ocorrencia
FROM parsed_trips
QUALIFY row_number() OVER (
    PARTITION BY viagem, linha, veiculo, saida
    ORDER BY closed_at DESC NULLS LAST, empresa_operadora NULLS LAST, chegada NULLS LAST,
             total_usuarios NULLS LAST, ocorrencia NULLS LAST) = 1
