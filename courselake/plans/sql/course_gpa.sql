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
)
SELECT uuid, CAST(a + ab + b + bc + c + d + f AS BIGINT) AS students, CAST(CASE WHEN a + ab + b + bc + c + d + f > 0 THEN (4 * a + 3.5 * ab + 3 * b + 2.5 * bc + 2 * c + d) / (a + ab + b + bc + c + d + f) END AS DOUBLE) AS gpa
FROM counts
