WITH chosen AS (
    SELECT * FROM (
        SELECT term, subject_code, course_id, response_id, body,
               row_number() OVER (PARTITION BY term, subject_code, course_id ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM package_responses
        WHERE ok AND json_valid(body) AND json_type(body) = 'ARRAY'
    ) WHERE rn = 1
),
elements AS (
    SELECT term, subject_code, course_id, CAST(i AS INTEGER) AS position,
           json_extract(body, '$[' || i || ']') AS p
    FROM chosen, range(CAST(json_array_length(body) AS BIGINT)) AS t(i)
),
instructor_items AS (
    SELECT term, subject_code, course_id, position, json_extract_string(p, '$.enrollmentClassNumber') AS section_id,
           CAST(j AS INTEGER) AS instructor_position,
           json_extract(p, '$.sections[0].instructors[' || j || ']') AS ins
    FROM elements, range(CAST(coalesce(json_array_length(p, '$.sections[0].instructors'), 0) AS BIGINT)) AS t(j)
),
section_instructors AS (
    SELECT term, subject_code, course_id, position, instructor_position, section_id,
           regexp_replace(coalesce(json_extract_string(ins, '$.name.first'), '') || ' ' ||
                          coalesce(json_extract_string(ins, '$.name.last'), ''), '^\s+|\s+$', '', 'g') AS instructor_name
    FROM instructor_items
)
SELECT * FROM section_instructors WHERE instructor_name <> ''
