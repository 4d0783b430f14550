-- Row count and mean of each feature per id.
WITH cells AS (SELECT id, unnest(features) AS v, unnest(range(50)) AS idx FROM feature_rows),
per_feature AS (SELECT id, idx, count(*)::BIGINT AS rows, sum(v) / count(*) AS mean FROM cells GROUP BY id, idx)
SELECT id, any_value(rows) AS rows, list(mean ORDER BY idx) AS means FROM per_feature GROUP BY id
