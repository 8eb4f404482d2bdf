WITH numbered AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY code, name ORDER BY run_no) AS stretch
    FROM run_members WHERE code IS NOT NULL
),
stretches AS (
    SELECT code, name, min(run_ts) AS valid_from, max(run_no) + 1 AS run_no
    FROM numbered GROUP BY code, name, stretch
)
SELECT code AS codigo_empresa,
       (row_number() OVER (PARTITION BY code ORDER BY valid_from))::INTEGER AS version,
       name AS nome_empresa, valid_from, run_ts AS valid_to, run_ts IS NULL AS is_current
FROM stretches LEFT JOIN company_runs USING (run_no)
