-- Per-era mean vectors of training files and of tournament files, side by side.
WITH raw_lines AS (
    SELECT regexp_extract(file_path, '[^/]*$') AS file_name, value FROM data_lines
    WHERE regexp_extract(file_path, '[^/]*$') IN ('training_data.csv', 'tournament_data.csv')
),
{line_rule},
cells AS (
    SELECT file_name, era, unnest(features) AS v, unnest(range(50)) AS idx
    FROM parsed_lines WHERE reason IS NULL
),
per_feature AS (SELECT file_name, era, idx, sum(v) / count(*) AS mean FROM cells GROUP BY ALL),
vectors AS (SELECT file_name, era, list(mean ORDER BY idx) AS means FROM per_feature GROUP BY ALL)
SELECT era,
       coalesce(list(means) FILTER (WHERE file_name = 'training_data.csv'), []) AS training,
       coalesce(list(means) FILTER (WHERE file_name = 'tournament_data.csv'), []) AS tournament
FROM vectors GROUP BY era
