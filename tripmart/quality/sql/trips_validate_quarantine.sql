SELECT viagem, linha, empresa_operadora, veiculo, saida,
       concat_ws(',', if(day IS NULL, 'bad_date', NULL),
                      if(NOT in_calendar, 'outside_calendar', NULL),
                      if(linha IS NULL OR regexp_full_match(linha, ' *'), 'no_line', NULL),
                      if(sk_empresa = -1, 'unknown_company', NULL)) AS reasons
FROM trip
WHERE reasons <> ''
