WITH centred AS (
    SELECT *, median(trips::DOUBLE) OVER (PARTITION BY linha, isodow(day)) AS median_trips
    FROM line_days
    QUALIFY count(*) OVER (PARTITION BY linha, isodow(day)) >= 8
)
SELECT *, median(abs(trips - median_trips)) OVER (PARTITION BY linha, isodow(day)) AS mad
FROM centred
QUALIFY abs(trips - median_trips) >= 3 * greatest(mad, 1)
