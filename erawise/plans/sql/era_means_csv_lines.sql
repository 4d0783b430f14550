-- Per-era mean vectors and their CSV line: era, then the 50 means in Java's
-- Double.toString layout, rebuilt from DuckDB's shortest round-trip digits.
WITH cells AS (SELECT era, unnest(features) AS v, unnest(range(50)) AS idx FROM feature_rows),
means AS (SELECT era, idx, sum(v) / count(*) AS m FROM cells GROUP BY era, idx),
texts AS (
    SELECT era, idx, m, ltrim(CAST(m AS VARCHAR), '-') AS a,
           CASE WHEN CAST(m AS VARCHAR) LIKE '-%' THEN '-' ELSE '' END AS sign
    FROM means
),
digits AS (
    SELECT *,
           CASE WHEN a LIKE '%e%' THEN rtrim(replace(split_part(a, 'e', 1), '.', ''), '0')
                WHEN split_part(a, '.', 1) <> '0' THEN rtrim(split_part(a, '.', 1) || split_part(a, '.', 2), '0')
                ELSE rtrim(ltrim(split_part(a, '.', 2), '0'), '0') END AS d,
           CASE WHEN a LIKE '%e%' THEN CAST(split_part(a, 'e', 2) AS INTEGER)
                WHEN split_part(a, '.', 1) <> '0' THEN length(split_part(a, '.', 1)) - 1
                ELSE -(length(split_part(a, '.', 2)) - length(ltrim(split_part(a, '.', 2), '0')) + 1) END AS e
    FROM texts
),
java AS (
    SELECT era, idx, m,
           CASE WHEN isnan(m) THEN 'NaN'
                WHEN m = 'inf'::DOUBLE THEN 'Infinity'
                WHEN m = '-inf'::DOUBLE THEN '-Infinity'
                WHEN m = 0 THEN sign || '0.0'
                WHEN abs(m) >= 1e-3 AND abs(m) < 1e7 THEN
                    CASE WHEN e >= 0
                         THEN sign || rpad(substr(d, 1, e + 1), CAST(e + 1 AS INTEGER), '0') || '.'
                              || CASE WHEN length(d) > e + 1 THEN substr(d, e + 2) ELSE '0' END
                         ELSE sign || '0.' || repeat('0', -e - 1) || d END
                ELSE sign || substr(d, 1, 1) || '.' || CASE WHEN length(d) > 1 THEN substr(d, 2) ELSE '0' END
                     || 'E' || CAST(e AS VARCHAR)
           END AS txt
    FROM digits
)
SELECT era, list(m ORDER BY idx) AS means, era || ',' || string_agg(txt, ',' ORDER BY idx) AS line
FROM java GROUP BY era
