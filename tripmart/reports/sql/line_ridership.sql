SELECT *, 1000 * riders / nullif(metres, 0) AS riders_per_km
FROM (SELECT linha, month, count(*) AS trips, count(*) FILTER (measured) AS measured_trips,
             coalesce(sum(riders) FILTER (measured), 0)::BIGINT AS riders,
             coalesce(sum(metres) FILTER (measured), 0)::BIGINT AS metres
      FROM (SELECT *, metres > 0 AND riders >= 0 AS measured FROM trip)
      WHERE linha IS NOT NULL AND day IS NOT NULL
      GROUP BY linha, month)
