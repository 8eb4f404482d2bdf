WITH spans AS (SELECT DISTINCT veiculo, start_ts, end_ts FROM trip WHERE end_ts > start_ts)
SELECT veiculo, a.start_ts AS first_start, a.end_ts AS first_end,
       b.start_ts AS second_start, b.end_ts AS second_end,
       date_sub('minute', b.start_ts, least(a.end_ts, b.end_ts))::INTEGER AS overlap_minutes
FROM spans AS a JOIN spans AS b USING (veiculo)
WHERE (a.start_ts, a.end_ts) < (b.start_ts, b.end_ts) AND b.start_ts < a.end_ts
