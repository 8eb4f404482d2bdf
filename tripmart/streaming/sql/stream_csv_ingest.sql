SELECT file_name, as_date_key(day) AS data_viagem, fields[2] AS numero_linha,
       fields[3] AS codigo_empresa, fields[4] AS tipo_dia
FROM (SELECT *, as_date(fields[1]) AS day FROM csv_rows WHERE dataset = 'mapa_controle_operacional')
