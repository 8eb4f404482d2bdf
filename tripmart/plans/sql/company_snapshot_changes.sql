WITH compared AS (
    SELECT coalesce(n.run_no, o.run_no + 1) AS run_no, coalesce(n.code, o.code) AS codigo_empresa,
           CASE WHEN o.code IS NULL THEN 'insert' WHEN n.code IS NULL THEN 'delete'
                WHEN o.name IS DISTINCT FROM n.name THEN 'rename' END AS change,
           o.name AS old_name, n.name AS new_name
    FROM run_members AS o
    FULL JOIN run_members AS n ON n.code = o.code AND n.run_no = o.run_no + 1
)
SELECT run_id, codigo_empresa, change, old_name, new_name
FROM compared JOIN company_runs USING (run_no)
WHERE codigo_empresa IS NOT NULL AND change IS NOT NULL
