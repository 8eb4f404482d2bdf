SELECT day, codigo_empresa, count(*) AS trips, count(*) FILTER (has_failed) AS failed,
       coalesce(sum(riders) FILTER (riders >= 0), 0)::BIGINT AS riders
FROM trip
WHERE day IS NOT NULL
GROUP BY day, codigo_empresa
