-- Typed records of every accepted line of data_lines.
WITH raw_lines AS (SELECT file_path, line_no, value FROM data_lines),
{line_rule}
SELECT file_path, line_no, id, era, data_type, features, target
FROM parsed_lines WHERE reason IS NULL
