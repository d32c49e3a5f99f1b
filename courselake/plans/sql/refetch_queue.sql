WITH requests AS (
    SELECT DISTINCT 'packages' AS feed, term, h.subject.subjectCode AS subject_code, h.courseId AS course_id, CAST(NULL AS VARCHAR) AS uuid
    FROM (SELECT term, unnest(hits) AS h FROM catalog_hits)
    WHERE term IS NOT NULL AND h.subject.subjectCode IS NOT NULL AND h.courseId IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'grades', NULL, NULL, NULL, course->>'$.uuid'
    FROM (SELECT unnest(CAST(body->'$.results' AS JSON[])) AS course FROM grade_course_pages
          WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY')
    WHERE course->>'$.uuid' IS NOT NULL
),
answers AS (
    SELECT DISTINCT 'packages' AS feed, term, subject_code, course_id, CAST(NULL AS VARCHAR) AS uuid, 0 AS source, response_id, fetched_at, ok, body, error, attempts
    FROM package_responses
    UNION ALL
    SELECT DISTINCT 'packages', term, subject_code, course_id, NULL, 1, response_id, fetched_at, ok, body, error, attempts FROM package_polls
    UNION ALL
    SELECT DISTINCT 'grades', NULL, NULL, NULL, uuid, 0, response_id, fetched_at, ok, body, error, attempts FROM grade_report_responses
),
judged AS (
    SELECT *, CASE WHEN NOT ok THEN 'failed' WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
                   WHEN json_type(body) <> if(feed = 'packages', 'ARRAY', 'OBJECT') THEN 'wrong_shape' END AS reason
    FROM answers
),
tried AS (
    SELECT feed, term, subject_code, course_id, uuid, sum(attempts) AS tries, bool_or(reason IS NULL) AS answered,
           arg_max({'reason': reason, 'error': error, 'fetched_at': fetched_at}, (fetched_at, response_id, source)) AS last
    FROM judged GROUP BY ALL
)
SELECT r.feed, r.term, r.subject_code, r.course_id, r.uuid, if(t.feed IS NULL, 'missing', t.last.reason) AS reason,
       CAST(coalesce(t.tries, 0) AS BIGINT) AS tries, t.last.error AS last_error, t.last.fetched_at AS last_fetched_at
FROM requests r LEFT JOIN tried t ON r.feed = t.feed AND r.term IS NOT DISTINCT FROM t.term AND r.subject_code IS NOT DISTINCT FROM t.subject_code
     AND r.course_id IS NOT DISTINCT FROM t.course_id AND r.uuid IS NOT DISTINCT FROM t.uuid
WHERE t.answered IS NOT TRUE
