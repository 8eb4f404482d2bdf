WITH service AS (
    SELECT linha, count(*) AS trips, count(DISTINCT veiculo) AS vehicles,
           min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS service_days
    FROM trip WHERE linha IS NOT NULL GROUP BY linha
)
SELECT as_hash_key(linha) AS sk_linha, linha AS codigo_linha, * EXCLUDE (linha) FROM service
UNION ALL
SELECT -1, 'UNKNOWN', count(*), count(DISTINCT veiculo), min(day), max(day), count(DISTINCT day)
FROM trip WHERE linha IS NULL
