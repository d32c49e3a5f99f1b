WITH chosen AS (
    SELECT * FROM (
        SELECT term, subject_code, course_id, response_id, body,
               row_number() OVER (PARTITION BY term, subject_code, course_id ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM package_responses
        WHERE ok AND json_valid(body) AND json_type(body) = 'ARRAY'
    ) WHERE rn = 1
),
elements AS (
    SELECT term, subject_code, course_id, response_id, CAST(i AS INTEGER) AS position,
           json_extract(body, '$[' || i || ']') AS p
    FROM chosen, range(CAST(json_array_length(body) AS BIGINT)) AS t(i)
)
SELECT term, subject_code, course_id, response_id, position,
       json_extract_string(p, '$.enrollmentClassNumber') AS section_id,
       json_extract_string(p, '$.courseId') AS package_course_id,
       TRY_CAST(json_extract_string(p, '$.published') AS BOOLEAN) AS published,
       json_extract_string(p, '$.packageEnrollmentStatus.status') AS raw_status,
       CAST(coalesce(json_array_length(p, '$.sections'), 0) AS INTEGER) AS components
FROM elements
