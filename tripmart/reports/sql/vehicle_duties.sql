WITH flagged AS (
    SELECT *, start_ts > INTERVAL 60 MINUTE + max(end_ts) OVER (
                  PARTITION BY veiculo ORDER BY start_ts
                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS opens
    FROM trip WHERE veiculo IS NOT NULL AND end_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY veiculo ORDER BY start_ts) AS duty
    FROM flagged
)
SELECT veiculo, min(start_ts) AS duty_start, max(end_ts) AS duty_end,
       count(*) AS trips, count(DISTINCT linha) AS lines
FROM numbered
GROUP BY veiculo, duty
