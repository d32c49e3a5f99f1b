WITH listing AS (
    SELECT DISTINCT 'grade_course_pages' AS source, page_id AS id,
           CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
                WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.results'), '') <> 'ARRAY' THEN 'wrong_shape'
           END AS reason
    FROM grade_course_pages
),
reports AS (
    SELECT DISTINCT 'grade_report_responses' AS source, response_id AS id,
           CASE WHEN NOT ok THEN 'failed'
                WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
                WHEN json_type(body) <> 'OBJECT' THEN 'wrong_shape' END AS reason
    FROM grade_report_responses
),
packages AS (
    SELECT DISTINCT 'package_responses' AS source, response_id AS id,
           CASE WHEN NOT ok THEN 'failed'
                WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
                WHEN json_type(body) <> 'ARRAY' THEN 'wrong_shape' END AS reason
    FROM package_responses
),
pages AS (
    SELECT DISTINCT 'teacher_pages' AS source, page_id AS id,
           CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
                WHEN coalesce(json_array_length(body, '$.errors'), 0) > 0 THEN 'service_error'
                WHEN json_type(body) <> 'OBJECT'
                     OR coalesce(json_type(body, '$.data.search.teachers.edges'), '') <> 'ARRAY' THEN 'wrong_shape'
           END AS reason
    FROM teacher_pages
)
SELECT source, CAST(id AS BIGINT) AS id, reason FROM (
    SELECT * FROM listing UNION ALL SELECT * FROM reports UNION ALL SELECT * FROM packages UNION ALL SELECT * FROM pages
) WHERE reason IS NOT NULL
