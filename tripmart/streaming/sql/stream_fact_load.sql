SELECT sk_data, sk_empresa, linha AS codigo_linha
FROM trip
