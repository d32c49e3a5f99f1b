WITH hit_rows AS (
    SELECT response_id, term, page_no, CAST(i - 1 AS INTEGER) AS position, hits[i] AS hit
    FROM catalog_hits, range(1, CAST(len(hits) + 1 AS BIGINT)) AS t(i)
    WHERE hits[i] IS NOT NULL
)
SELECT response_id, term, page_no, position, hit.courseId AS course_id, hit.subject.subjectCode AS subject_code,
       hit.catalogNumber AS catalog_number, hit.fullCourseDesignation AS full_course_designation, hit.title AS title,
       coalesce(list_transform(hit.breadths, lambda b: b.code), []) AS breadths
FROM hit_rows
