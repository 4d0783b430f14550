-- Distance of each day's live feature means from training, in training deviations.
WITH {live_windows},
raw_lines AS (
    SELECT window_start, value FROM labelled
    UNION ALL
    SELECT NULL, value FROM data_lines WHERE file_path LIKE '%\_data.csv' ESCAPE '\'
),
{line_rule},
cells AS (
    SELECT window_start, data_type, unnest(features) AS v, unnest(range(50)) AS feature
    FROM parsed_lines WHERE reason IS NULL
),
training AS (
    SELECT feature, avg(v) AS train_mean, nullif(stddev_pop(v), 0) AS deviation FROM cells
    WHERE window_start IS NULL AND data_type = 'train' AND isfinite(v) GROUP BY feature
),
live AS (
    SELECT window_start, feature, count(*) AS live_values, avg(v) AS live_mean FROM cells
    WHERE window_start IS NOT NULL AND isfinite(v) GROUP BY window_start, feature
)
SELECT window_start, feature::INTEGER AS feature, live_values, live_mean, train_mean,
       (live_mean - train_mean) / deviation AS shift
FROM live JOIN training USING (feature)
