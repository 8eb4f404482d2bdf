SELECT sk_data,
       count(*) FILTER (closed_at IS NULL OR closed_at < TIMESTAMP '2025-09-01') AS rows_before,
       count(*) FILTER (closed_at >= TIMESTAMP '2025-09-01') AS rows_added,
       count(*) AS rows_after,
       count(*) FILTER (sk_empresa = -1) AS unknown_rows
FROM trip
GROUP BY sk_data
