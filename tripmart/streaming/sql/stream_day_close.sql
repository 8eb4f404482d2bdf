-- For a log that arrives in two deliveries, the second with the trips closed from September on.
WITH delivered AS (
    SELECT *, day + INTERVAL 8 DAY AS deadline,
           coalesce(closed_at >= TIMESTAMP '2025-09-01', false) AS in_second,
           day IS NOT NULL AND coalesce(closed_at < deadline, true) AS closed_in_time,
           CASE WHEN closed_at <= TIMESTAMP '2026-02-20 12:00:00' THEN closed_at END AS credible
    FROM trip
),
judged AS (
    SELECT *, closed_in_time AND NOT coalesce(in_second AND deadline <= (
                  SELECT max(credible) FROM delivered WHERE closed_in_time AND NOT in_second
              ), false) AS counted
    FROM delivered
)
SELECT day,
       CASE WHEN NOT bool_or(counted) THEN 'diverted'
            WHEN deadline <= (SELECT max(credible) FROM judged WHERE counted) THEN 'published'
            ELSE 'open' END AS status,
       count(*) FILTER (counted) AS trips, count(*) FILTER (counted AND has_failed) AS failed,
       coalesce(sum(riders) FILTER (counted AND riders > 0), 0)::BIGINT AS riders,
       count(*) FILTER (NOT counted) AS late_trips
FROM judged
GROUP BY day, deadline
