WITH hit_rows AS (
    SELECT response_id, term, page_no, CAST(i - 1 AS INTEGER) AS position, hits[i] AS hit
    FROM catalog_hits, range(1, CAST(len(hits) + 1 AS BIGINT)) AS t(i)
    WHERE hits[i] IS NOT NULL
),
courses AS (
    SELECT * FROM (
        SELECT term, hit.courseId AS course_id, hit.subject.subjectCode AS subject_code,
               hit.minimumCredits AS minimum_credits, hit.maximumCredits AS maximum_credits,
               row_number() OVER (PARTITION BY term, hit.courseId ORDER BY page_no, position) AS rn
        FROM hit_rows WHERE hit.courseId IS NOT NULL
    ) WHERE rn = 1
),
terms AS (SELECT term, lag(term) OVER (ORDER BY term) AS previous_term FROM (SELECT DISTINCT term FROM courses)),
cur AS (SELECT DISTINCT term, course_id FROM courses)
SELECT t.term, t.previous_term,
       CAST((SELECT count(*) FROM cur a WHERE a.term = t.term
             AND NOT EXISTS (SELECT 1 FROM cur b WHERE b.term = t.previous_term AND b.course_id = a.course_id)) AS BIGINT) AS added,
       CAST((SELECT count(*) FROM cur b WHERE b.term = t.previous_term
             AND NOT EXISTS (SELECT 1 FROM cur a WHERE a.term = t.term AND a.course_id = b.course_id)) AS BIGINT) AS dropped,
       CAST((SELECT count(*) FROM cur a JOIN cur b ON a.course_id = b.course_id
             WHERE a.term = t.term AND b.term = t.previous_term) AS BIGINT) AS kept
FROM terms t WHERE t.previous_term IS NOT NULL
