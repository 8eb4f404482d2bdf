SELECT viagem, linha, veiculo, saida, minutes, metres, riders
FROM trip
WHERE linha IS NOT NULL AND ocorrencia IS NULL
