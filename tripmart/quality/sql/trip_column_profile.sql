WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT * EXCLUDE (processing_timestamp) FROM mapa_controle_operacional)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       count(n) AS distinct_values,
       min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM (DESCRIBE mapa_controle_operacional) LEFT JOIN counts USING (column_name)
WHERE column_type = 'VARCHAR'
GROUP BY column_name
