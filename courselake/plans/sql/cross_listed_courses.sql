WITH pages AS (
    SELECT DISTINCT ON (page_id) page_id, crawl_id, page_no, body
    FROM grade_course_pages
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
),
listing AS (
    SELECT page_id, crawl_id, page_no, CAST(i AS INTEGER) AS position,
           json_extract(body, '$.results[' || i || ']') AS r
    FROM pages, range(CAST(json_array_length(body, '$.results') AS BIGINT)) AS t(i)
),
rows AS (
    SELECT page_id, crawl_id, page_no, position,
           json_extract_string(r, '$.uuid') AS uuid,
           json_extract_string(r, '$.number') AS number,
           json_extract_string(r, '$.name') AS name,
           coalesce(list_filter(
               CAST(json_extract_string(r, '$.subjects[*].abbreviation') AS VARCHAR[]),
               lambda x: x IS NOT NULL), []) AS abbreviations
    FROM listing
),
first_listing AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY page_id, position) AS rn
        FROM rows WHERE uuid IS NOT NULL
    ) WHERE rn = 1
)
SELECT uuid, number, list_distinct_ordered AS aliases,
       list_transform(list_distinct_ordered, lambda x: x || ' ' || number) AS names
FROM (
    SELECT uuid, number,
           list_filter(abbreviations, lambda x, i: list_position(abbreviations, x) = i) AS list_distinct_ordered
    FROM first_listing
)
WHERE len(list_distinct_ordered) >= 2
