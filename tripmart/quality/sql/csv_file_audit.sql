WITH files AS (
    SELECT dataset, file_name, count(*) FILTER (regexp_full_match(line_text, '[ \t]*')) AS blank_lines
    FROM raw_csv_lines WHERE file_name LIKE '%.csv' GROUP BY ALL
)
SELECT dataset, file_name, coalesce(len(h.names), 0)::INTEGER AS header_fields,
       count(r.fields) AS data_rows,
       count(*) FILTER (len(r.fields) < len(h.names)) AS short_rows,
       count(*) FILTER (len(r.fields) > len(h.names)) AS long_rows,
       blank_lines, coalesce(h.names <> h.dataset_names, false) AS header_drift
FROM files
LEFT JOIN csv_headers AS h USING (dataset, file_name)
LEFT JOIN csv_rows AS r USING (dataset, file_name)
GROUP BY dataset, file_name, blank_lines, h.names, h.dataset_names
