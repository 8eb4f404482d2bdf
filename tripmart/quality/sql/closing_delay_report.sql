SELECT *, sum(trips) OVER (PARTITION BY month ORDER BY delay_days)
          / sum(trips) OVER (PARTITION BY month) AS cumulative_share
FROM (SELECT month, (closed_at::DATE - day)::INTEGER AS delay_days, count(*) AS trips
      FROM trip WHERE day IS NOT NULL AND closed_at IS NOT NULL GROUP BY ALL)
