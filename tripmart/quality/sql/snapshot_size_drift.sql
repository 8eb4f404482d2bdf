SELECT *, total_bytes / nullif(previous_bytes, 0) AS ratio,
       coalesce(total_bytes > 2 * previous_bytes OR previous_bytes > 2 * total_bytes, false)
           AS suspicious
FROM (SELECT dataset, run_id, total_bytes, lag(run_id) OVER in_order AS previous_run_id,
             lag(total_bytes) OVER in_order AS previous_bytes
      FROM bronze_runs
      WHERE complete AND run_ts IS NOT NULL
      WINDOW in_order AS (PARTITION BY dataset ORDER BY run_ts))
