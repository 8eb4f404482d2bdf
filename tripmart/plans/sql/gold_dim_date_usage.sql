WITH days AS (
    SELECT unnest(generate_series(DATE '2000-01-01', DATE '2040-12-31', INTERVAL 1 DAY))::DATE AS d
)
SELECT as_date_key(d) AS sk_data, d AS data, year(d)::INTEGER AS ano, month(d)::INTEGER AS mes,
       day(d)::INTEGER AS dia, weekofyear(d)::INTEGER AS semana_ano,
       isodow(d)::INTEGER AS dia_semana, isodow(d) >= 6 AS fim_de_semana,
       quarter(d)::INTEGER AS trimestre, day(last_day(d))::INTEGER AS ultimo_dia_mes,
       strftime(d, '%m/%Y') AS mes_ano, TIMESTAMP '2026-02-20 12:00:00' AS _data_processamento,
       count(trip.day) AS trips
FROM days LEFT JOIN trip ON trip.day = d
GROUP BY d
