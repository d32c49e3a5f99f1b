WITH chosen AS (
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
filled AS (
    SELECT uuid, course_uuid, coalesce(a, 0) AS a, coalesce(ab, 0) AS ab, coalesce(b, 0) AS b, coalesce(bc, 0) AS bc,
           coalesce(c, 0) AS c, coalesce(d, 0) AS d, coalesce(f, 0) AS f,
           coalesce(a, 0) + coalesce(ab, 0) + coalesce(b, 0) + coalesce(bc, 0) + coalesce(c, 0) + coalesce(d, 0) + coalesce(f, 0) AS n
    FROM counts
)
SELECT uuid, CASE
        WHEN n = 0 THEN NULL
        WHEN f > n // 2 THEN 'F'
        WHEN f + d > n // 2 THEN 'D'
        WHEN f + d + c > n // 2 THEN 'C'
        WHEN f + d + c + bc > n // 2 THEN 'BC'
        WHEN f + d + c + bc + b > n // 2 THEN 'B'
        WHEN f + d + c + bc + b + ab > n // 2 THEN 'AB'
        ELSE 'A' END AS median_grade
FROM filled
