WITH counted AS (
    SELECT as_outcome(ocorrencia) AS realizacao_viagem, as_integer(justificativa) AS code,
           count(*) AS trips
    FROM trip WHERE ocorrencia IS NOT NULL GROUP BY ALL
)
SELECT realizacao_viagem, code AS codigo_evento, name AS descricao, trips,
       (row_number() OVER ranked)::INTEGER AS position,
       sum(trips) OVER ranked / sum(trips) OVER (PARTITION BY realizacao_viagem) AS cumulative_share
FROM counted LEFT JOIN causes USING (code)
WINDOW ranked AS (PARTITION BY realizacao_viagem ORDER BY trips DESC, code NULLS LAST)
