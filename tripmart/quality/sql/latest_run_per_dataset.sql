SELECT dataset, max(run_id) FILTER (complete AND run_ts IS NOT NULL) AS run_id,
       max(run_ts) FILTER (complete) AS run_ts, count(run_ts) FILTER (complete) AS usable_runs
FROM bronze_runs
GROUP BY dataset
