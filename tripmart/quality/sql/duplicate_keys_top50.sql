SELECT (row_number() OVER (ORDER BY copies DESC, viagem NULLS LAST, linha NULLS LAST,
                                    veiculo NULLS LAST, saida NULLS LAST))::INTEGER AS position, *
FROM (SELECT viagem, linha, veiculo, saida, count(*) AS copies
      FROM mapa_controle_operacional GROUP BY ALL HAVING count(*) > 1)
QUALIFY position <= 50
