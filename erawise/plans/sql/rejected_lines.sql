-- Every rejected line of data_lines with its first failing reason.
WITH raw_lines AS (SELECT file_path, line_no, value FROM data_lines),
{line_rule}
SELECT file_path, line_no, value, reason FROM parsed_lines WHERE reason IS NOT NULL
