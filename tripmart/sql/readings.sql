WITH
-- The company list: every member, the listed codes, and the dimension of a first load.
members AS (
    SELECT as_hash_key(codigo_empresa) AS sk_empresa, *
    FROM (SELECT as_integer(tipo_de_dia)::VARCHAR AS codigo_empresa, min(descricao) AS nome_empresa
          FROM empresa_operadora GROUP BY 1)
),
listed AS (SELECT * FROM members WHERE codigo_empresa IS NOT NULL),
unknown_member AS (
    SELECT -1::BIGINT AS sk_empresa, 'UNKNOWN' AS codigo_empresa,
           'Empresa Desconhecida' AS nome_empresa
),
dimension AS (FROM members UNION ALL FROM unknown_member),
-- The stored dimension after the synchronising merge.
synchronised AS (
    SELECT m.* FROM members AS m LEFT JOIN dim_empresa_anterior USING (codigo_empresa)
    UNION ALL
    SELECT u.* FROM unknown_member AS u
    LEFT JOIN (FROM dim_empresa_anterior ANTI JOIN listed USING (codigo_empresa)) USING (sk_empresa)
),

-- The other two code lists, with one name per code.
day_types AS (
    SELECT as_integer(tipo_de_dia) AS code, min(descricao) AS name FROM tipo_dia GROUP BY 1
),
causes AS (
    SELECT as_integer(codigo_evento) AS code, min(descricao) AS name
    FROM codigo_interrupcao_viagem GROUP BY 1
),

-- The trip log with everything that its text means.
parsed_trips AS (
    SELECT *, as_date(viagem) AS day, as_minute(saida) AS departure,
           (as_minute(chegada) - as_minute(saida) + 1440) % 1440 AS minutes,
           as_date(data_fechamento[:10]) + to_minutes(
               CASE WHEN data_fechamento[11] = ' ' THEN as_minute(data_fechamento[12:]) END
           ) AS closed_at,
           as_integer(extensao) AS metres, as_integer(total_usuarios) AS riders,
           coalesce(ocorrencia IN ('VN', 'VI'), false) AS has_failed
    FROM mapa_controle_operacional
),
trip AS (
    SELECT t.*, as_date_key(day) AS sk_data, date_trunc('month', day)::DATE AS month,
           year(day) BETWEEN 2000 AND 2040 AS in_calendar,
           day + to_minutes(departure) AS start_ts, day + to_minutes(departure + minutes) AS end_ts,
           coalesce(l.sk_empresa, -1) AS sk_empresa,
           coalesce(l.codigo_empresa, 'UNKNOWN') AS codigo_empresa
    FROM parsed_trips AS t LEFT JOIN listed AS l ON l.codigo_empresa = t.empresa_operadora
),
line_days AS (
    SELECT linha, day, count(*) AS trips FROM trip
    WHERE linha IS NOT NULL AND day IS NOT NULL GROUP BY ALL
),

-- The valid archived runs of the company list, numbered in time order, and what each lists.
company_runs AS (
    SELECT *, row_number() OVER (ORDER BY run_id) AS run_no
    FROM (SELECT DISTINCT run_id, as_run_time(run_id) AS run_ts FROM empresa_snapshots)
    WHERE run_ts IS NOT NULL
),
run_members AS (
    SELECT *, code::VARCHAR AS codigo_empresa
    FROM (SELECT run_no, run_ts, as_integer(tipo_de_dia) AS code, min(descricao) AS name
          FROM empresa_snapshots JOIN company_runs USING (run_id) GROUP BY ALL)
),

-- The run folders of the bronze zone.
bronze_runs AS (
    SELECT dataset, run_id, as_run_time(run_id) AS run_ts,
           bool_or(file_name = '_SUCCESS') AS complete,
           count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes
    FROM bronze_files GROUP BY dataset, run_id
),

-- The raw zone: headers, and data lines beside the names that a load by position gives them.
csv_lines AS (
    SELECT dataset, file_name, as_fields(line_text) AS fields,
           row_number() OVER (PARTITION BY dataset, file_name ORDER BY line_no) = 1 AS is_header
    FROM raw_csv_lines
    WHERE file_name LIKE '%.csv' AND NOT regexp_full_match(line_text, '[ \t]*')
),
csv_headers AS (
    SELECT *, first(names) OVER (PARTITION BY dataset ORDER BY file_name) AS dataset_names
    FROM (SELECT dataset, file_name, fields AS originals,
                 list_transform(fields, lambda field: coalesce(as_column_name(field), '')) AS names
          FROM csv_lines WHERE is_header)
),
csv_rows AS (
    SELECT dataset, file_name, names, dataset_names,
           list_transform(fields, lambda field: nullif(field, '')) AS fields
    FROM csv_lines JOIN csv_headers USING (dataset, file_name) WHERE NOT is_header
),

-- The star that the raw zone gives.
delivered_dimension AS (
    SELECT as_hash_key(codigo_empresa) AS sk_empresa, *
    FROM (SELECT as_integer(fields[1])::VARCHAR AS codigo_empresa, min(fields[2]) AS nome_empresa
          FROM csv_rows WHERE dataset = 'empresa_operadora' GROUP BY 1)
    UNION ALL FROM unknown_member
),
delivered_fact AS (
    SELECT day, as_date_key(day) AS sk_data, coalesce(sk_empresa, -1) AS sk_empresa, codigo_linha
    FROM (SELECT as_date(fields[1]) AS day, fields[2] AS codigo_linha, fields[3] AS codigo_empresa
          FROM csv_rows WHERE dataset = 'mapa_controle_operacional')
    LEFT JOIN delivered_dimension USING (codigo_empresa)
)
