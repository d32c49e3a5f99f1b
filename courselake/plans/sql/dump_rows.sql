WITH inserts AS (
    SELECT file_name,
           list_filter(regexp_extract_all(text, '(?:''(?:[^'']|'''')*''|--[^\n]*|[^'';-]+|-)+;?'),
                       lambda s: regexp_matches(s, '(?is)^\s*(?:--[^\n]*\s*)*INSERT\s+INTO\s+[`\"]?teachers[`\"]?\s*\(')) AS stmts
    FROM insert_dumps
),
statements AS (
    SELECT file_name, CAST(i - 1 AS INTEGER) AS statement, stmts[i] AS stmt
    FROM inserts, range(1, CAST(len(stmts) + 1 AS BIGINT)) AS t(i)
),
parts AS (
    SELECT file_name, statement,
           list_filter(list_transform(string_split(regexp_extract(stmt, '(?is)^\s*(?:--[^\n]*\s*)*INSERT\s+INTO\s+[`\"]?teachers[`\"]?\s*\(([^)]*)\)', 1), ','),
                                      lambda c: lower(trim(regexp_replace(c, '[`"\s]', '', 'g')))),
                       lambda c: c <> '') AS columns,
           regexp_extract_all(regexp_extract(stmt, '(?is)^\s*(?:--[^\n]*\s*)*INSERT\s+INTO\s+[`\"]?teachers[`\"]?\s*\([^)]*\)\s*VALUES\s*(.*)$', 1), '\((?:''(?:[^'']|'''')*''|[^''()]+)*\)') AS tuples
    FROM statements
),
tuple_rows AS (
    SELECT file_name, statement, CAST(j - 1 AS INTEGER) AS row_in_statement, columns,
           list_transform(regexp_extract_all(substr(tuples[j], 2, length(tuples[j]) - 2), '''(?:[^'']|'''')*''|[^,''\s()]+'),
                          lambda v: CASE WHEN starts_with(v, '''') THEN replace(substr(v, 2, length(v) - 2), '''''', '''')
                                         WHEN upper(v) IN ('NULL', 'NAN') THEN NULL ELSE v END) AS values_
    FROM parts, range(1, CAST(len(tuples) + 1 AS BIGINT)) AS t(j)
)
SELECT file_name, statement, row_in_statement,
       values_[list_position(columns, 'uid')] AS uid, values_[list_position(columns, 'first_name')] AS first_name, values_[list_position(columns, 'last_name')] AS last_name,
       values_[list_position(columns, 'department')] AS department,
       CASE WHEN isnan(TRY_CAST(values_[list_position(columns, 'avg_rating')] AS DOUBLE)) THEN NULL ELSE TRY_CAST(values_[list_position(columns, 'avg_rating')] AS DOUBLE) END AS avg_rating,
       coalesce(TRY_CAST(values_[list_position(columns, 'num_ratings')] AS INTEGER), CASE WHEN TRY_CAST(values_[list_position(columns, 'num_ratings')] AS DOUBLE) = floor(TRY_CAST(values_[list_position(columns, 'num_ratings')] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(values_[list_position(columns, 'num_ratings')] AS DOUBLE) AS INTEGER) END) AS num_ratings,
       CASE WHEN isnan(TRY_CAST(values_[list_position(columns, 'avg_difficulty')] AS DOUBLE)) THEN NULL ELSE TRY_CAST(values_[list_position(columns, 'avg_difficulty')] AS DOUBLE) END AS avg_difficulty,
       CASE WHEN isnan(TRY_CAST(values_[list_position(columns, 'would_take_again_percent')] AS DOUBLE)) THEN NULL ELSE TRY_CAST(values_[list_position(columns, 'would_take_again_percent')] AS DOUBLE) END AS would_take_again_percent
FROM tuple_rows
