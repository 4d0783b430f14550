-- Row count and mean of each feature per data_type.
WITH cells AS (SELECT data_type, unnest(features) AS v, unnest(range(50)) AS idx FROM feature_rows),
per_feature AS (SELECT data_type, idx, count(*)::BIGINT AS rows, sum(v) / count(*) AS mean FROM cells GROUP BY data_type, idx)
SELECT data_type, any_value(rows) AS rows, list(mean ORDER BY idx) AS means FROM per_feature GROUP BY data_type
