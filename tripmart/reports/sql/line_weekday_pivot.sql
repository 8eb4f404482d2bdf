SELECT linha,
       count(*) FILTER (isodow(day) = 1) AS mon, count(*) FILTER (isodow(day) = 2) AS tue,
       count(*) FILTER (isodow(day) = 3) AS wed, count(*) FILTER (isodow(day) = 4) AS thu,
       count(*) FILTER (isodow(day) = 5) AS fri, count(*) FILTER (isodow(day) = 6) AS sat,
       count(*) FILTER (isodow(day) = 7) AS sun, count(*) AS trips,
       count(*) FILTER (isodow(day) >= 6) / count(*) AS weekend_share
FROM trip
WHERE in_calendar
GROUP BY linha
