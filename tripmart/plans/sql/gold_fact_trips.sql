SELECT sk_data, sk_empresa, linha AS codigo_linha,
       TIMESTAMP '2026-02-20 12:00:00' AS _data_processamento
FROM trip
