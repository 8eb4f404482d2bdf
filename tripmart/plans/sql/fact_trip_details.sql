SELECT sk_data, sk_empresa, linha AS codigo_linha, veiculo, start_ts, minutes, metres, riders,
       CASE WHEN ocorrencia IS NOT NULL THEN as_outcome(ocorrencia) END AS realizacao_viagem,
       d.name AS day_type, c.name AS cause
FROM trip AS t
LEFT JOIN day_types AS d ON d.code = as_integer(t.tipo_dia)
LEFT JOIN causes AS c ON c.code = as_integer(t.justificativa)
