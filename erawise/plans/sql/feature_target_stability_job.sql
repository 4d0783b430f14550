-- Mean and deviation over the eras of each feature's correlation with the target.
WITH cells AS (
    SELECT era, target, unnest(features) AS v, unnest(range(50)) AS feature
    FROM feature_rows WHERE target IS NOT NULL
),
correlations AS (
    SELECT era, feature, corr(v, target) AS r FROM cells WHERE isfinite(v)
    GROUP BY era, feature HAVING min(v) < max(v) AND min(target) < max(target)
)
SELECT feature::INTEGER AS feature, count(*) AS eras, avg(r) AS mean_corr, stddev_samp(r) AS sd_corr
FROM correlations GROUP BY feature
