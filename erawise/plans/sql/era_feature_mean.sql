-- Mean of feature 0 per era.
SELECT era, sum(features[1]) / count(*) AS mean FROM feature_rows GROUP BY era
