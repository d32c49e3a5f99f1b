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
)
SELECT term, subject_code, CAST(count(*) AS BIGINT) AS courses, CAST(sum(minimum_credits) AS BIGINT) AS min_credits,
       CAST(sum(maximum_credits) AS BIGINT) AS max_credits,
       CAST(count(*) FILTER (WHERE maximum_credits > minimum_credits) AS BIGINT) AS variable
FROM courses GROUP BY term, subject_code
