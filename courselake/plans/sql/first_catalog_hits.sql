WITH hit_rows AS (
    SELECT response_id, term, page_no, CAST(i - 1 AS INTEGER) AS position, hits[i] AS hit
    FROM catalog_hits, range(1, CAST(len(hits) + 1 AS BIGINT)) AS t(i)
    WHERE hits[i] IS NOT NULL
)
SELECT term, CAST(rank AS INTEGER) AS rank, course_id FROM (
    SELECT term, hit.courseId AS course_id,
           row_number() OVER (PARTITION BY term ORDER BY page_no, position, response_id) AS rank
    FROM hit_rows
) WHERE rank <= 50
