WITH coded AS (SELECT day, as_integer(t.tipo_dia) AS code FROM trip AS t WHERE day IS NOT NULL),
prevailing AS (
    SELECT day, code FROM coded WHERE code IS NOT NULL GROUP BY day, code
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, code) = 1
)
SELECT c.day, isodow(c.day) >= 6 AS fim_de_semana, p.code AS codigo_tipo_dia, d.name AS label,
       count(*) AS trips, count(*) FILTER (c.code <> p.code) AS disagreeing,
       count(*) FILTER (c.code IS NULL) AS unreadable
FROM coded AS c
LEFT JOIN prevailing AS p ON p.day = c.day
LEFT JOIN day_types AS d ON d.code = p.code
GROUP BY ALL
