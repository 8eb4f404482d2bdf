SELECT sk_data AS data_viagem, linha AS numero_linha, empresa_operadora AS codigo_empresa, tipo_dia
FROM trip
