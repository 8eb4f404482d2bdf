WITH used AS (
    SELECT 'empresa_operadora' AS field, t.empresa_operadora AS raw_value, day FROM trip AS t
    UNION ALL SELECT 'tipo_dia', t.tipo_dia, day FROM trip AS t
    UNION ALL SELECT 'justificativa', justificativa, day FROM trip
),
codes AS (
    SELECT 'empresa_operadora' AS field, codigo_empresa::INTEGER AS code FROM listed
    UNION ALL SELECT 'tipo_dia', code FROM day_types
    UNION ALL SELECT 'justificativa', code FROM causes
)
SELECT u.field, raw_value, count(*) AS trips, repaired.code AS repaired_code,
       min(day) AS first_day, max(day) AS last_day
FROM used AS u
ANTI JOIN codes AS exact ON exact.field = u.field AND exact.code::VARCHAR = raw_value
LEFT JOIN codes AS repaired ON repaired.field = u.field AND repaired.code = as_integer(raw_value)
WHERE raw_value IS NOT NULL
GROUP BY ALL
