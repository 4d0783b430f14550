-- Key "era" and feature 0 of every record.
SELECT era AS key, features[1] AS value FROM feature_rows
