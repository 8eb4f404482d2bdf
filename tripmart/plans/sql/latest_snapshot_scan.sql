SELECT run_id, tipo_de_dia, descricao
FROM empresa_snapshots
WHERE run_id = (SELECT max(run_id) FROM company_runs)
