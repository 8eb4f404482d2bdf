SELECT *, TIMESTAMP '2026-02-20 12:00:00' AS _data_processamento
FROM dimension
