-- Per-era mean of each of the 50 features over accepted data-file lines.
WITH {data_files},
{line_rule},
cells AS (
    SELECT era, unnest(features) AS v, unnest(range(50)) AS idx
    FROM parsed_lines WHERE reason IS NULL
),
per_feature AS (SELECT era, idx, sum(v) / count(*) AS mean FROM cells GROUP BY era, idx)
SELECT era, list(mean ORDER BY idx) AS means FROM per_feature GROUP BY era
