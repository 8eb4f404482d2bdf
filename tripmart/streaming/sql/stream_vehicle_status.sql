SELECT veiculo, count(*) AS trips, coalesce(sum(metres) FILTER (metres >= 0), 0)::BIGINT AS metres,
       max(start_ts) AS last_start,
       first(linha ORDER BY start_ts DESC, linha NULLS LAST) AS last_line,
       max(start_ts) FILTER (has_failed) AS last_failure
FROM trip
WHERE veiculo IS NOT NULL AND start_ts <= TIMESTAMP '2026-02-20 12:00:00'
GROUP BY veiculo
