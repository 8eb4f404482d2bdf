WITH RECURSIVE
entries AS (
    SELECT DISTINCT as_integer(tipo_de_dia) AS code, nullif(lower(trim(descricao, ' ')), '') AS name
    FROM (SELECT tipo_de_dia, descricao FROM empresa_operadora
          UNION ALL
          SELECT tipo_de_dia, descricao FROM empresa_snapshots SEMI JOIN company_runs USING (run_id))
    WHERE code IS NOT NULL
),
links AS (SELECT DISTINCT a.code, b.code AS other FROM entries AS a JOIN entries AS b USING (name)),
reached AS (
    SELECT DISTINCT code, code AS origin FROM entries
    UNION
    SELECT other, origin FROM reached JOIN links USING (code) WHERE origin < other
),
grouped AS (SELECT code, min(origin) AS company_id FROM reached GROUP BY code)
SELECT code AS codigo_empresa, company_id, count(*) OVER company AS group_codes,
       max(l.codigo_empresa::INTEGER) OVER company AS current_code
FROM grouped LEFT JOIN listed AS l ON l.codigo_empresa = code::VARCHAR
WINDOW company AS (PARTITION BY company_id)
