-- Per one-day window and era, accepted messages and their feature means.
WITH {live_windows},
raw_lines AS (SELECT window_start, window_end, window_label, value FROM labelled),
{line_rule},
cells AS (
    SELECT window_start, window_end, window_label, era, unnest(features) AS v, unnest(range(50)) AS idx
    FROM parsed_lines WHERE reason IS NULL
),
per_feature AS (
    SELECT window_start, window_end, window_label, era, idx, count(*)::BIGINT AS lines,
           sum(v) / count(*) AS mean
    FROM cells GROUP BY ALL
)
SELECT window_start, window_end, window_label, era, any_value(lines) AS lines,
       list(mean ORDER BY idx) AS means
FROM per_feature GROUP BY window_start, window_end, window_label, era
