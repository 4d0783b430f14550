-- Outcome counts per data file.
WITH {data_files},
{line_rule}
SELECT file_path, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS accepted,
       count(*) FILTER (WHERE reason = 'short_row')::BIGINT AS short_row,
       count(*) FILTER (WHERE reason = 'bad_feature')::BIGINT AS bad_feature,
       count(*) FILTER (WHERE reason = 'bad_target')::BIGINT AS bad_target
FROM parsed_lines GROUP BY file_path
