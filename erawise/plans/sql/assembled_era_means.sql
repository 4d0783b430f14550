-- Per-era means of the 50 features, in feature order.
WITH cells AS (SELECT era, unnest(features) AS v, unnest(range(50)) AS idx FROM feature_rows),
per_feature AS (SELECT era, idx, sum(v) / count(*) AS mean FROM cells GROUP BY era, idx)
SELECT era, list(mean ORDER BY idx) AS means FROM per_feature GROUP BY era
