WITH dated AS (
    SELECT month, t.empresa_operadora AS logged_code,
           (SELECT max(run_no) FROM company_runs WHERE run_ts::DATE <= t.day) AS run_no
    FROM trip AS t WHERE day IS NOT NULL
)
SELECT month, coalesce(m.codigo_empresa, 'UNKNOWN') AS codigo_empresa,
       if(m.code IS NULL, 'Empresa Desconhecida', m.name) AS nome_empresa, count(*) AS trips
FROM dated AS d
LEFT JOIN run_members AS m ON m.run_no = d.run_no AND m.codigo_empresa = d.logged_code
GROUP BY 1, 2, 3
