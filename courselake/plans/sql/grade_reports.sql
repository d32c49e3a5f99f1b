WITH chosen AS (
    SELECT uuid, body FROM (
        SELECT uuid, body,
               row_number() OVER (PARTITION BY uuid ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM grade_report_responses
        WHERE ok AND json_valid(body) AND json_type(body) = 'OBJECT'
    ) WHERE rn = 1
)
SELECT uuid,
    json_extract_string(body, '$.courseUuid') AS course_uuid,
    TRY_CAST(json_extract_string(body, '$.cumulative.aCount') AS BIGINT) AS a_count,
    TRY_CAST(json_extract_string(body, '$.cumulative.abCount') AS BIGINT) AS ab_count,
    TRY_CAST(json_extract_string(body, '$.cumulative.bCount') AS BIGINT) AS b_count,
    TRY_CAST(json_extract_string(body, '$.cumulative.bcCount') AS BIGINT) AS bc_count,
    TRY_CAST(json_extract_string(body, '$.cumulative.cCount') AS BIGINT) AS c_count,
    TRY_CAST(json_extract_string(body, '$.cumulative.dCount') AS BIGINT) AS d_count,
    TRY_CAST(json_extract_string(body, '$.cumulative.fCount') AS BIGINT) AS f_count,
    CAST(coalesce(json_array_length(body, '$.courseOfferings'), 0) AS INTEGER) AS offerings,
    TRY_CAST(json_extract_string(body, '$.courseOfferings[0].cumulative.aCount') AS BIGINT) AS recent_a,
    TRY_CAST(json_extract_string(body, '$.courseOfferings[0].cumulative.abCount') AS BIGINT) AS recent_ab,
    TRY_CAST(json_extract_string(body, '$.courseOfferings[0].cumulative.bCount') AS BIGINT) AS recent_b,
    TRY_CAST(json_extract_string(body, '$.courseOfferings[0].cumulative.bcCount') AS BIGINT) AS recent_bc,
    TRY_CAST(json_extract_string(body, '$.courseOfferings[0].cumulative.cCount') AS BIGINT) AS recent_c,
    TRY_CAST(json_extract_string(body, '$.courseOfferings[0].cumulative.dCount') AS BIGINT) AS recent_d,
    TRY_CAST(json_extract_string(body, '$.courseOfferings[0].cumulative.fCount') AS BIGINT) AS recent_f
FROM chosen
