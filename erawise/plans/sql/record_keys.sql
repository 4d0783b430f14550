-- Grouping key for the key name "era".
SELECT id, era, data_type, era AS key FROM feature_rows
