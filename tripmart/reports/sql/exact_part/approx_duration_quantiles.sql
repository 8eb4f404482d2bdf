SELECT linha, count(*) AS trips
FROM trip
WHERE linha IS NOT NULL AND ocorrencia IS NULL AND minutes > 0
GROUP BY linha
