WITH records AS (
    SELECT * EXCLUDE (processing_timestamp) FROM mapa_controle_operacional
    UNION ALL BY NAME
    SELECT fields[list_position(names, 'viagem')] AS viagem,
           fields[list_position(names, 'linha')] AS linha,
           fields[list_position(names, 'empresa_operadora')] AS empresa_operadora,
           fields[list_position(names, 'tipo_dia')] AS tipo_dia,
           fields[list_position(names, 'veiculo')] AS veiculo,
           fields[list_position(names, 'saida')] AS saida,
           fields[list_position(names, 'chegada')] AS chegada,
           fields[list_position(names, 'extensao')] AS extensao,
           fields[list_position(names, 'total_usuarios')] AS total_usuarios,
           fields[list_position(names, 'ocorrencia')] AS ocorrencia,
           fields[list_position(names, 'data_fechamento')] AS data_fechamento
    FROM csv_rows WHERE dataset = 'mapa_controle_operacional'
),
trimmed AS (
    SELECT * REPLACE (
        regexp_replace(viagem, '^ +| +$', '', 'g') AS viagem,
        regexp_replace(saida, '^ +| +$', '', 'g') AS saida,
        nullif(regexp_replace(veiculo, '^ +| +$', '', 'g'), '') AS veiculo,
        translate(nullif(regexp_replace(linha, '^ +| +$', '', 'g'), ''),
                  'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS linha)
    FROM records
),
repaired AS (
    SELECT *, as_date(written) AS day, as_date(written) + to_minutes(as_minute(saida)) AS start_ts,
           as_date(data_fechamento[:10]) + to_minutes(
               CASE WHEN data_fechamento[11] = ' ' THEN as_minute(data_fechamento[12:]) END
           ) AS closed_at
    FROM (SELECT *, regexp_replace(viagem, '^(\d{4})-(\d\d)-(\d\d)$', '\3/\2/\1') AS written
          FROM trimmed)
),
survivors AS (
    SELECT *, count(*) OVER (PARTITION BY linha, veiculo, start_ts) AS records,
           as_integer(empresa_operadora)::VARCHAR AS codigo_empresa,
           as_integer(extensao) AS metres, as_integer(total_usuarios) AS riders
    FROM repaired
    WHERE start_ts IS NOT NULL AND linha IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY linha, veiculo, start_ts
        ORDER BY closed_at DESC NULLS LAST, empresa_operadora NULLS LAST, tipo_dia NULLS LAST,
                 chegada NULLS LAST, extensao NULLS LAST, total_usuarios NULLS LAST,
                 ocorrencia NULLS LAST) = 1
),
known AS (
    SELECT sk_empresa, codigo_empresa FROM listed
    UNION SELECT sk_empresa, codigo_empresa FROM delivered_dimension
)
SELECT linha, veiculo, start_ts, as_date_key(day) AS sk_data, coalesce(sk_empresa, -1) AS sk_empresa,
       (as_minute(chegada) - as_minute(saida) + 1440) % 1440 AS minutes,
       CASE WHEN metres >= 0 THEN metres END AS metres,
       CASE WHEN riders >= 0 THEN riders END AS riders, ocorrencia, records
FROM survivors LEFT JOIN known USING (codigo_empresa)
