-- Rows per era and data split, with the labelled report line.
SELECT era, data_type, count(*)::BIGINT AS rows,
       'era: ' || era || ', data_type: ' || data_type || ', rows: ' || count(*) AS line
FROM feature_rows GROUP BY era, data_type
