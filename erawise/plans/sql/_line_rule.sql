-- The dataset line rule over a relation raw_lines(value, ...): split at every
-- comma, drop trailing empty fields, strip U+0000..U+0020 from each field,
-- check the 50 features as floating literals and an optional 32-bit target.
-- Defines parsed_lines: raw_lines' columns plus id, era, data_type, features,
-- target and reason (null for an accepted line).
split_lines AS (
    SELECT *, string_split(regexp_replace(coalesce(value, ''), ',+$', ''), ',') AS fields
    FROM raw_lines
),
stripped_lines AS (
    SELECT *, len(fields) AS n_fields,
           list_transform(fields, lambda f: regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS toks
    FROM split_lines
),
checked_lines AS (
    SELECT *,
           CASE WHEN n_fields >= 53 THEN list_bool_and(list_transform(toks[4:53], lambda t: regexp_full_match(t,
               '[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)')))
           END AS features_ok,
           CASE WHEN n_fields = 54 AND regexp_full_match(toks[54], '[+-]?[0-9]+')
                THEN try_cast(toks[54] AS INTEGER) END AS target_value
    FROM stripped_lines
),
parsed_lines AS (
    SELECT * EXCLUDE (fields, n_fields, toks, features_ok, target_value),
           toks[1] AS id, toks[2] AS era, toks[3] AS data_type,
           CASE WHEN features_ok THEN list_transform(toks[4:53], lambda t:
               CASE
                   WHEN regexp_full_match(t, '[+-]?NaN') THEN 'NaN'::DOUBLE
                   WHEN regexp_full_match(t, '[+-]?0[xX].*') THEN
                       (CASE WHEN t LIKE '-%' THEN -1.0 ELSE 1.0 END)
                       * (coalesce(try_cast('0x' || nullif(regexp_extract(t, '0[xX]([0-9a-fA-F]*)', 1), '') AS HUGEINT), 0)::DOUBLE
                          + coalesce(try_cast('0x' || nullif(regexp_extract(t, '\.([0-9a-fA-F]+)[pP]', 1), '') AS HUGEINT), 0)::DOUBLE
                            / pow(16, length(regexp_extract(t, '\.([0-9a-fA-F]+)[pP]', 1))))
                       * pow(2, CAST(regexp_extract(t, '[pP]([+-]?[0-9]+)', 1) AS INTEGER))
                   ELSE CAST(regexp_replace(t, '[fFdD]$', '') AS DOUBLE)
               END) END AS features,
           CASE WHEN n_fields = 54 THEN target_value END AS target,
           CASE WHEN n_fields < 53 THEN 'short_row'
                WHEN NOT features_ok THEN 'bad_feature'
                WHEN n_fields = 54 AND target_value IS NULL THEN 'bad_target' END AS reason
    FROM checked_lines
)
