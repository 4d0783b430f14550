raw_lines AS (
    SELECT file_path, line_no, value FROM data_lines
    WHERE regexp_full_match(regexp_extract(file_path, '[^/]*$'), '.*_data\.csv')
)
