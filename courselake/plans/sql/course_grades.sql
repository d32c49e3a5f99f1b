WITH pages AS (
    SELECT DISTINCT ON (page_id) page_id, crawl_id, page_no, body
    FROM grade_course_pages
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
),
listing AS (
    SELECT page_id, crawl_id, page_no, CAST(i AS INTEGER) AS position,
           json_extract(body, '$.results[' || i || ']') AS r
    FROM pages, range(CAST(json_array_length(body, '$.results') AS BIGINT)) AS t(i)
),
rows AS (
    SELECT page_id, crawl_id, page_no, position,
           json_extract_string(r, '$.uuid') AS uuid,
           json_extract_string(r, '$.number') AS number,
           json_extract_string(r, '$.name') AS name,
           coalesce(list_filter(
               CAST(json_extract_string(r, '$.subjects[*].abbreviation') AS VARCHAR[]),
               lambda x: x IS NOT NULL), []) AS abbreviations
    FROM listing
),
first_listing AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY page_id, position) AS rn
        FROM rows WHERE uuid IS NOT NULL
    ) WHERE rn = 1
),
chosen AS (
    SELECT uuid, body FROM (
        SELECT uuid, body,
               row_number() OVER (PARTITION BY uuid ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM grade_report_responses
        WHERE ok AND json_valid(body) AND json_type(body) = 'OBJECT'
    ) WHERE rn = 1
),
counts AS (
    SELECT uuid,
        json_extract_string(body, '$.courseUuid') AS course_uuid,
        TRY_CAST(json_extract_string(body, '$.cumulative.aCount') AS BIGINT) AS a,
        TRY_CAST(json_extract_string(body, '$.cumulative.abCount') AS BIGINT) AS ab,
        TRY_CAST(json_extract_string(body, '$.cumulative.bCount') AS BIGINT) AS b,
        TRY_CAST(json_extract_string(body, '$.cumulative.bcCount') AS BIGINT) AS bc,
        TRY_CAST(json_extract_string(body, '$.cumulative.cCount') AS BIGINT) AS c,
        TRY_CAST(json_extract_string(body, '$.cumulative.dCount') AS BIGINT) AS d,
        TRY_CAST(json_extract_string(body, '$.cumulative.fCount') AS BIGINT) AS f,
        TRY_CAST(json_extract_string(body, '$.courseOfferings[0].cumulative.aCount') AS BIGINT) AS ra,
        TRY_CAST(json_extract_string(body, '$.courseOfferings[0].cumulative.abCount') AS BIGINT) AS rab,
        TRY_CAST(json_extract_string(body, '$.courseOfferings[0].cumulative.bCount') AS BIGINT) AS rb,
        TRY_CAST(json_extract_string(body, '$.courseOfferings[0].cumulative.bcCount') AS BIGINT) AS rbc,
        TRY_CAST(json_extract_string(body, '$.courseOfferings[0].cumulative.cCount') AS BIGINT) AS rc,
        TRY_CAST(json_extract_string(body, '$.courseOfferings[0].cumulative.dCount') AS BIGINT) AS rd,
        TRY_CAST(json_extract_string(body, '$.courseOfferings[0].cumulative.fCount') AS BIGINT) AS rf
    FROM chosen
),
stats AS (
    SELECT uuid, course_uuid,
        CASE WHEN (CASE WHEN a + ab + b + bc + c + d + f > 0 THEN (4 * a + 3.5 * ab + 3 * b + 2.5 * bc + 2 * c + d) / (a + ab + b + bc + c + d + f) END) IS NULL THEN NULL WHEN (CASE WHEN a + ab + b + bc + c + d + f > 0 THEN (4 * a + 3.5 * ab + 3 * b + 2.5 * bc + 2 * c + d) / (a + ab + b + bc + c + d + f) END) * 8 = floor((CASE WHEN a + ab + b + bc + c + d + f > 0 THEN (4 * a + 3.5 * ab + 3 * b + 2.5 * bc + 2 * c + d) / (a + ab + b + bc + c + d + f) END) * 8) THEN CAST(round((CASE WHEN a + ab + b + bc + c + d + f > 0 THEN (4 * a + 3.5 * ab + 3 * b + 2.5 * bc + 2 * c + d) / (a + ab + b + bc + c + d + f) END), 2) AS DECIMAL(3,2)) ELSE CAST(printf('%.2f', (CASE WHEN a + ab + b + bc + c + d + f > 0 THEN (4 * a + 3.5 * ab + 3 * b + 2.5 * bc + 2 * c + d) / (a + ab + b + bc + c + d + f) END)) AS DECIMAL(3,2)) END AS cumulative_gpa,
        CASE WHEN (CASE WHEN ra + rab + rb + rbc + rc + rd + rf > 0 THEN (4 * ra + 3.5 * rab + 3 * rb + 2.5 * rbc + 2 * rc + rd) / (ra + rab + rb + rbc + rc + rd + rf) END) IS NULL THEN NULL WHEN (CASE WHEN ra + rab + rb + rbc + rc + rd + rf > 0 THEN (4 * ra + 3.5 * rab + 3 * rb + 2.5 * rbc + 2 * rc + rd) / (ra + rab + rb + rbc + rc + rd + rf) END) * 8 = floor((CASE WHEN ra + rab + rb + rbc + rc + rd + rf > 0 THEN (4 * ra + 3.5 * rab + 3 * rb + 2.5 * rbc + 2 * rc + rd) / (ra + rab + rb + rbc + rc + rd + rf) END) * 8) THEN CAST(round((CASE WHEN ra + rab + rb + rbc + rc + rd + rf > 0 THEN (4 * ra + 3.5 * rab + 3 * rb + 2.5 * rbc + 2 * rc + rd) / (ra + rab + rb + rbc + rc + rd + rf) END), 2) AS DECIMAL(3,2)) ELSE CAST(printf('%.2f', (CASE WHEN ra + rab + rb + rbc + rc + rd + rf > 0 THEN (4 * ra + 3.5 * rab + 3 * rb + 2.5 * rbc + 2 * rc + rd) / (ra + rab + rb + rbc + rc + rd + rf) END)) AS DECIMAL(3,2)) END AS most_recent_gpa,
        CASE
            WHEN coalesce(a,0)+coalesce(ab,0)+coalesce(b,0)+coalesce(bc,0)+coalesce(c,0)+coalesce(d,0)+coalesce(f,0) = 0 THEN NULL
            WHEN coalesce(f,0) > (coalesce(a,0)+coalesce(ab,0)+coalesce(b,0)+coalesce(bc,0)+coalesce(c,0)+coalesce(d,0)+coalesce(f,0)) // 2 THEN 'F'
            WHEN coalesce(f,0)+coalesce(d,0) > (coalesce(a,0)+coalesce(ab,0)+coalesce(b,0)+coalesce(bc,0)+coalesce(c,0)+coalesce(d,0)+coalesce(f,0)) // 2 THEN 'D'
            WHEN coalesce(f,0)+coalesce(d,0)+coalesce(c,0) > (coalesce(a,0)+coalesce(ab,0)+coalesce(b,0)+coalesce(bc,0)+coalesce(c,0)+coalesce(d,0)+coalesce(f,0)) // 2 THEN 'C'
            WHEN coalesce(f,0)+coalesce(d,0)+coalesce(c,0)+coalesce(bc,0) > (coalesce(a,0)+coalesce(ab,0)+coalesce(b,0)+coalesce(bc,0)+coalesce(c,0)+coalesce(d,0)+coalesce(f,0)) // 2 THEN 'BC'
            WHEN coalesce(f,0)+coalesce(d,0)+coalesce(c,0)+coalesce(bc,0)+coalesce(b,0) > (coalesce(a,0)+coalesce(ab,0)+coalesce(b,0)+coalesce(bc,0)+coalesce(c,0)+coalesce(d,0)+coalesce(f,0)) // 2 THEN 'B'
            WHEN coalesce(f,0)+coalesce(d,0)+coalesce(c,0)+coalesce(bc,0)+coalesce(b,0)+coalesce(ab,0) > (coalesce(a,0)+coalesce(ab,0)+coalesce(b,0)+coalesce(bc,0)+coalesce(c,0)+coalesce(d,0)+coalesce(f,0)) // 2 THEN 'AB'
            ELSE 'A' END AS median_grade,
        CASE WHEN (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(a / (a + ab + b + bc + c + d + f), 0) END) IS NULL THEN NULL WHEN (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(a / (a + ab + b + bc + c + d + f), 0) END) * 8 = floor((CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(a / (a + ab + b + bc + c + d + f), 0) END) * 8) THEN CAST(round((CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(a / (a + ab + b + bc + c + d + f), 0) END), 2) AS DECIMAL(3,2)) ELSE CAST(printf('%.2f', (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(a / (a + ab + b + bc + c + d + f), 0) END)) AS DECIMAL(3,2)) END AS a_percentage,
        CASE WHEN (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(ab / (a + ab + b + bc + c + d + f), 0) END) IS NULL THEN NULL WHEN (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(ab / (a + ab + b + bc + c + d + f), 0) END) * 8 = floor((CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(ab / (a + ab + b + bc + c + d + f), 0) END) * 8) THEN CAST(round((CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(ab / (a + ab + b + bc + c + d + f), 0) END), 2) AS DECIMAL(3,2)) ELSE CAST(printf('%.2f', (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(ab / (a + ab + b + bc + c + d + f), 0) END)) AS DECIMAL(3,2)) END AS ab_percentage,
        CASE WHEN (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(b / (a + ab + b + bc + c + d + f), 0) END) IS NULL THEN NULL WHEN (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(b / (a + ab + b + bc + c + d + f), 0) END) * 8 = floor((CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(b / (a + ab + b + bc + c + d + f), 0) END) * 8) THEN CAST(round((CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(b / (a + ab + b + bc + c + d + f), 0) END), 2) AS DECIMAL(3,2)) ELSE CAST(printf('%.2f', (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(b / (a + ab + b + bc + c + d + f), 0) END)) AS DECIMAL(3,2)) END AS b_percentage,
        CASE WHEN (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(bc / (a + ab + b + bc + c + d + f), 0) END) IS NULL THEN NULL WHEN (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(bc / (a + ab + b + bc + c + d + f), 0) END) * 8 = floor((CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(bc / (a + ab + b + bc + c + d + f), 0) END) * 8) THEN CAST(round((CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(bc / (a + ab + b + bc + c + d + f), 0) END), 2) AS DECIMAL(3,2)) ELSE CAST(printf('%.2f', (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(bc / (a + ab + b + bc + c + d + f), 0) END)) AS DECIMAL(3,2)) END AS bc_percentage,
        CASE WHEN (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(c / (a + ab + b + bc + c + d + f), 0) END) IS NULL THEN NULL WHEN (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(c / (a + ab + b + bc + c + d + f), 0) END) * 8 = floor((CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(c / (a + ab + b + bc + c + d + f), 0) END) * 8) THEN CAST(round((CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(c / (a + ab + b + bc + c + d + f), 0) END), 2) AS DECIMAL(3,2)) ELSE CAST(printf('%.2f', (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(c / (a + ab + b + bc + c + d + f), 0) END)) AS DECIMAL(3,2)) END AS c_percentage,
        CASE WHEN (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(d / (a + ab + b + bc + c + d + f), 0) END) IS NULL THEN NULL WHEN (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(d / (a + ab + b + bc + c + d + f), 0) END) * 8 = floor((CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(d / (a + ab + b + bc + c + d + f), 0) END) * 8) THEN CAST(round((CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(d / (a + ab + b + bc + c + d + f), 0) END), 2) AS DECIMAL(3,2)) ELSE CAST(printf('%.2f', (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(d / (a + ab + b + bc + c + d + f), 0) END)) AS DECIMAL(3,2)) END AS d_percentage,
        CASE WHEN (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(f / (a + ab + b + bc + c + d + f), 0) END) IS NULL THEN NULL WHEN (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(f / (a + ab + b + bc + c + d + f), 0) END) * 8 = floor((CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(f / (a + ab + b + bc + c + d + f), 0) END) * 8) THEN CAST(round((CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(f / (a + ab + b + bc + c + d + f), 0) END), 2) AS DECIMAL(3,2)) ELSE CAST(printf('%.2f', (CASE WHEN a + ab + b + bc + c + d + f = 0 THEN NULL ELSE nullif(f / (a + ab + b + bc + c + d + f), 0) END)) AS DECIMAL(3,2)) END AS f_percentage
    FROM counts
    WHERE course_uuid IS NOT NULL
),
course_grades AS (
    SELECT s.course_uuid, abbreviation || ' ' || l.number AS course_name, s.cumulative_gpa, s.most_recent_gpa,
           s.median_grade, s.a_percentage, s.ab_percentage, s.b_percentage, s.bc_percentage, s.c_percentage,
           s.d_percentage, s.f_percentage
    FROM first_listing l JOIN stats s ON s.uuid = l.uuid, unnest(l.abbreviations) AS u(abbreviation)
)
SELECT * FROM course_grades
