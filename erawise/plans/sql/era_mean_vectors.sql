-- Row count and mean of each feature per era.
WITH cells AS (SELECT era, unnest(features) AS v, unnest(range(50)) AS idx FROM feature_rows),
per_feature AS (SELECT era, idx, count(*)::BIGINT AS rows, sum(v) / count(*) AS mean FROM cells GROUP BY era, idx)
SELECT era, any_value(rows) AS rows, list(mean ORDER BY idx) AS means FROM per_feature GROUP BY era
