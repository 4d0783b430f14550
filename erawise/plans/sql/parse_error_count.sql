-- Lines of data files read, accepted and rejected.
WITH {data_files},
{line_rule}
SELECT count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected
FROM parsed_lines
