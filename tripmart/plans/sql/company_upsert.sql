WITH oldest AS (
    SELECT as_hash_key(codigo_empresa) AS sk_empresa, codigo_empresa, name, run_ts
    FROM run_members WHERE run_no = 1
)
SELECT *, TIMESTAMP '2026-02-20 12:00:00' AS _data_processamento FROM dimension
UNION ALL
SELECT * FROM oldest ANTI JOIN dimension USING (sk_empresa)
