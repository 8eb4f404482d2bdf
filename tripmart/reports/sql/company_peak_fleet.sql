WITH spans AS (
    SELECT DISTINCT codigo_empresa, day, veiculo, start_ts, end_ts FROM trip
    WHERE veiculo IS NOT NULL AND end_ts > start_ts
),
on_road AS (
    SELECT codigo_empresa, day, moment, count(DISTINCT veiculo) AS buses
    FROM (SELECT DISTINCT codigo_empresa, day, start_ts AS moment FROM spans)
    JOIN spans USING (codigo_empresa, day)
    WHERE start_ts <= moment AND moment < end_ts
    GROUP BY ALL
)
SELECT codigo_empresa, day, vehicles, buses AS peak_vehicles, moment AS peak_at
FROM (SELECT codigo_empresa, day, count(DISTINCT veiculo) AS vehicles FROM spans GROUP BY ALL)
JOIN on_road USING (codigo_empresa, day)
QUALIFY row_number() OVER (PARTITION BY codigo_empresa, day ORDER BY buses DESC, moment) = 1
