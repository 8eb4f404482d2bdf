WITH remaining AS (
    FROM bronze_runs
    QUALIFY run_ts IS NULL OR run_ts >= TIMESTAMP '2026-02-17 12:00:00'
        OR complete AND row_number() OVER (
            PARTITION BY dataset, complete ORDER BY run_ts DESC NULLS LAST) <= 3
)
SELECT dataset, run_id, file_name FROM bronze_files SEMI JOIN remaining USING (dataset, run_id)
