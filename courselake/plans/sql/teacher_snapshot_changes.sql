WITH dump_rows AS (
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
),
teachers AS (
    WITH valid AS (
        SELECT page_id, crawl_id, page_no, fetched_at, body FROM teacher_pages
        WHERE json_valid(body) AND json_type(body) = 'OBJECT'
          AND coalesce(json_array_length(body, '$.errors'), 0) = 0
          AND json_type(body, '$.data.search.teachers.edges') = 'ARRAY'
    ),
    edges AS (
        SELECT page_id, crawl_id, page_no, fetched_at, CAST(i AS INTEGER) AS position,
               json_extract(body, '$.data.search.teachers.edges[' || i || '].node') AS n
        FROM valid, range(CAST(json_array_length(body, '$.data.search.teachers.edges') AS BIGINT)) AS t(i)
    ),
    teacher_edges AS (
        SELECT page_id, crawl_id, page_no, position, fetched_at,
               json_extract_string(n, '$.id') AS id, json_extract_string(n, '$.legacyId') AS legacy_id,
               json_extract_string(n, '$.firstName') AS first_name, json_extract_string(n, '$.lastName') AS last_name,
               json_extract_string(n, '$.department') AS department,
               TRY_CAST(json_extract_string(n, '$.avgRating') AS DOUBLE) AS avg_rating,
               TRY_CAST(json_extract_string(n, '$.numRatings') AS INTEGER) AS num_ratings,
               TRY_CAST(json_extract_string(n, '$.avgDifficulty') AS DOUBLE) AS avg_difficulty,
               TRY_CAST(json_extract_string(n, '$.wouldTakeAgainPercent') AS DOUBLE) AS would_take_again_percent
        FROM edges
    ),
    teachers AS (
        SELECT id, legacy_id, first_name, last_name, department, avg_rating, num_ratings, avg_difficulty, would_take_again_percent FROM (
            SELECT *, row_number() OVER (PARTITION BY id ORDER BY page_id, position) AS rn
            FROM teacher_edges WHERE id IS NOT NULL
        ) WHERE rn = 1
    )
    SELECT * FROM teachers
),
old AS (
    SELECT uid, first_name, last_name, department, num_ratings, avg_rating FROM (
        SELECT r.*, row_number() OVER (PARTITION BY r.uid ORDER BY d.written_at DESC, r.file_name DESC,
                                                   r.statement DESC, r.row_in_statement DESC) AS rn
        FROM dump_rows r JOIN insert_dumps d ON d.file_name = r.file_name
        WHERE r.uid IS NOT NULL
    ) WHERE rn = 1
),
cur AS (
    SELECT id AS uid, first_name, last_name, department, num_ratings, avg_rating FROM teachers
),
both_sides AS (
    SELECT coalesce(o.uid, c.uid) AS uid,
           CASE WHEN o.uid IS NULL THEN 'added'
                WHEN c.uid IS NULL THEN 'removed'
                WHEN o.first_name IS DISTINCT FROM c.first_name
                  OR o.last_name IS DISTINCT FROM c.last_name
                  OR o.department IS DISTINCT FROM c.department
                  OR o.num_ratings IS DISTINCT FROM c.num_ratings
                  OR CASE WHEN o.avg_rating IS NULL AND c.avg_rating IS NULL THEN false
                          WHEN o.avg_rating IS NULL OR c.avg_rating IS NULL THEN true
                          ELSE abs(c.avg_rating - o.avg_rating) > 0.005 END
                THEN 'changed' END AS change
    FROM old o FULL OUTER JOIN cur c ON o.uid = c.uid
)
SELECT uid, change FROM both_sides WHERE change IS NOT NULL
