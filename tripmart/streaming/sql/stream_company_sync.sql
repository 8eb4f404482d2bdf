WITH newest AS (SELECT * FROM company_runs ORDER BY run_no DESC LIMIT 1)
SELECT as_hash_key(codigo_empresa) AS sk_empresa, codigo_empresa, name AS nome_empresa,
       run_ts AS _data_processamento
FROM run_members SEMI JOIN newest USING (run_no)
UNION ALL
SELECT *, (SELECT run_ts FROM newest) FROM unknown_member WHERE EXISTS (FROM newest)
