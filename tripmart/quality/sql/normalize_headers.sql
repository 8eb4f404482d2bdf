SELECT *, count(*) OVER (PARTITION BY dataset, file_name, normalized) > 1 AS collides
FROM (SELECT dataset, file_name, generate_subscripts(names, 1)::INTEGER AS position,
             unnest(originals) AS original, unnest(names) AS normalized
      FROM csv_headers)
