-- Line count of every data file.
WITH {data_files}
SELECT file_path, count(*)::BIGINT AS lines FROM raw_lines GROUP BY file_path
