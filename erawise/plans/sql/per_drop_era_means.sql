-- Per drop and era, accepted lines and the mean of each feature.
WITH {data_files},
{line_rule},
cells AS (
    SELECT regexp_extract(file_path, '^[^/]*/(.*)/[^/]*$', 1) AS "drop", era,
           unnest(features) AS v, unnest(range(50)) AS idx
    FROM parsed_lines WHERE reason IS NULL
),
per_feature AS (
    SELECT "drop", era, idx, count(*)::BIGINT AS lines, sum(v) / count(*) AS mean
    FROM cells GROUP BY "drop", era, idx
)
SELECT "drop", era, any_value(lines) AS lines, list(mean ORDER BY idx) AS means
FROM per_feature GROUP BY "drop", era
