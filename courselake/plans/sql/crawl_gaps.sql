WITH pages AS (
    SELECT crawl_id, page_no,
           coalesce(json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY', false) AS valid,
           body
    FROM grade_course_pages
),
per_page AS (
    SELECT crawl_id, page_no, bool_or(valid) AS valid,
           bool_or(valid AND json_extract_string(body, '$.nextPageUrl') IS NULL) AS last
    FROM pages GROUP BY crawl_id, page_no
),
per_crawl AS (
    SELECT crawl_id, count(*) AS pages, max(page_no) AS max_page, count(*) FILTER (WHERE page_no >= 1) AS in_range,
           count(*) FILTER (WHERE NOT valid) AS invalid, bool_or(last) AS has_last
    FROM per_page GROUP BY crawl_id
)
SELECT crawl_id, CAST(pages AS BIGINT) AS pages, CAST(max_page AS INTEGER) AS max_page,
       CAST(greatest(max_page, 0) - in_range AS BIGINT) AS missing, CAST(invalid AS BIGINT) AS invalid, has_last,
       (greatest(max_page, 0) - in_range = 0 AND invalid = 0 AND has_last) AS complete
FROM per_crawl
