WITH decided AS (
    SELECT *,
           CASE WHEN run_ts IS NULL THEN 'ignore'
                WHEN run_ts >= TIMESTAMP '2026-02-17 12:00:00' THEN 'keep'
                WHEN complete AND row_number() OVER (
                    PARTITION BY dataset, complete ORDER BY run_ts DESC NULLS LAST) <= 3 THEN 'keep'
                ELSE 'expire' END AS action
    FROM bronze_runs
)
SELECT dataset, run_id, action, if(action = 'expire', total_bytes, 0) AS bytes_freed
FROM decided
