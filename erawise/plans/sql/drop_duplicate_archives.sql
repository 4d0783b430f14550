-- Archives whose bytes are stored under several paths, with the earliest of them.
SELECT path, first_value(path) OVER (PARTITION BY content ORDER BY modification_time, path) AS first_path,
       count(*) OVER (PARTITION BY content) AS copies
FROM dataset_drops QUALIFY copies > 1
