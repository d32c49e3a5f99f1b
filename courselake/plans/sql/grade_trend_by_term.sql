WITH chosen AS (
    SELECT uuid, body FROM (
        SELECT uuid, body,
               row_number() OVER (PARTITION BY uuid ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM grade_report_responses
        WHERE ok AND json_valid(body) AND json_type(body) = 'OBJECT'
    ) WHERE rn = 1
),
offerings AS (
    SELECT json_extract(body, '$.courseOfferings[' || i || ']') AS o
    FROM chosen, range(CAST(coalesce(json_array_length(body, '$.courseOfferings'), 0) AS BIGINT)) AS t(i)
),
counted AS (
    SELECT json_extract_string(o, '$.termCode') AS term_code,
        TRY_CAST(json_extract_string(o, '$.cumulative.aCount') AS BIGINT) AS a,
        TRY_CAST(json_extract_string(o, '$.cumulative.abCount') AS BIGINT) AS ab,
        TRY_CAST(json_extract_string(o, '$.cumulative.bCount') AS BIGINT) AS b,
        TRY_CAST(json_extract_string(o, '$.cumulative.bcCount') AS BIGINT) AS bc,
        TRY_CAST(json_extract_string(o, '$.cumulative.cCount') AS BIGINT) AS c,
        TRY_CAST(json_extract_string(o, '$.cumulative.dCount') AS BIGINT) AS d,
        TRY_CAST(json_extract_string(o, '$.cumulative.fCount') AS BIGINT) AS f
    FROM offerings
)
SELECT term_code, CAST(count(*) AS BIGINT) AS courses, CAST(sum(a + ab + b + bc + c + d + f) AS BIGINT) AS students,
       CAST(CASE WHEN sum(a + ab + b + bc + c + d + f) > 0
            THEN sum(4 * a + 3.5 * ab + 3 * b + 2.5 * bc + 2 * c + d) / sum(a + ab + b + bc + c + d + f) END AS DOUBLE) AS pooled_gpa
FROM counted
WHERE term_code IS NOT NULL AND a IS NOT NULL AND ab IS NOT NULL AND b IS NOT NULL AND bc IS NOT NULL
  AND c IS NOT NULL AND d IS NOT NULL AND f IS NOT NULL
GROUP BY term_code
