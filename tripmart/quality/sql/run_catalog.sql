SELECT dataset, run_id, run_ts, complete, files, total_bytes
FROM bronze_runs
