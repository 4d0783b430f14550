-- The five training eras closest to each era with test or live rows.
WITH cells AS (
    SELECT era, data_type = 'train' AS train, unnest(features) AS v, unnest(range(50)) AS idx
    FROM feature_rows
    WHERE data_type IN ('train', 'test', 'live') AND len(list_filter(features, lambda x: NOT isfinite(x))) = 0
),
means AS (SELECT era, train, idx, avg(v) AS m FROM cells GROUP BY era, train, idx),
pairs AS (
    SELECT w.era, t.era AS training_era, sqrt(sum((w.m - t.m) * (w.m - t.m))) AS distance
    FROM means w JOIN means t USING (idx) WHERE t.train AND NOT w.train GROUP BY ALL
)
SELECT era, (row_number() OVER (PARTITION BY era ORDER BY round(distance, 9), training_era))::INTEGER AS rank,
       training_era, distance
FROM pairs QUALIFY rank <= 5
