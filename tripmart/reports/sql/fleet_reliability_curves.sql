WITH latest AS (
    FROM trip
    WHERE veiculo IS NOT NULL AND start_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY viagem, linha, veiculo, saida
        ORDER BY closed_at DESC NULLS LAST, empresa_operadora NULLS LAST, tipo_dia NULLS LAST,
                 chegada NULLS LAST, extensao NULLS LAST, total_usuarios NULLS LAST,
                 ocorrencia NULLS LAST) = 1
),
numbered AS (
    SELECT *, count(*) FILTER (ocorrencia = 'VI') OVER (
        PARTITION BY veiculo ORDER BY start_ts
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS spell
    FROM latest
),
shares AS (
    SELECT veiculo, spell, codigo_empresa, count(*) AS trips,
           coalesce(sum(metres) FILTER (metres > 0), 0) AS metres,
           count(*) FILTER (ocorrencia = 'VI') > 0 AS has_failed
    FROM numbered GROUP BY ALL
),
spells AS (
    SELECT first(codigo_empresa ORDER BY trips DESC, codigo_empresa) AS codigo_empresa,
           (sum(metres) // 1000)::BIGINT AS km, bool_or(has_failed) AS has_failed
    FROM shares GROUP BY veiculo, spell
),
ends AS (
    SELECT codigo_empresa, km, count(*) FILTER (has_failed) AS failed,
           count(*) FILTER (NOT has_failed) AS unfinished,
           (sum(count(*)) OVER (PARTITION BY codigo_empresa ORDER BY km DESC))::BIGINT AS at_risk
    FROM spells GROUP BY codigo_empresa, km
)
SELECT *, product(1 - failed / at_risk) OVER (PARTITION BY codigo_empresa ORDER BY km) AS survival
FROM ends
