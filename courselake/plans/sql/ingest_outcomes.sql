WITH final AS (
    SELECT * FROM (
        SELECT term, subject_code, course_id, ok, body,
               row_number() OVER (PARTITION BY term, subject_code, course_id ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM package_responses
    ) WHERE rn = 1
),
flagged AS (
    SELECT term, coalesce(ok AND json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY', false) AS usable, body FROM final
)
SELECT term, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE usable) AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE NOT usable) AS BIGINT) AS failed,
       CAST(coalesce(sum(CASE WHEN usable THEN json_array_length(CASE WHEN json_valid(body) THEN body END) END), 0) AS BIGINT) AS packages
FROM flagged GROUP BY term
