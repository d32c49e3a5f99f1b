WITH RECURSIVE valid AS (
    SELECT DISTINCT crawl_id, page_id, cursor, fetched_at,
           json_extract_string(body, '$.data.search.teachers.pageInfo.endCursor') AS end_cursor,
           CAST(json_array_length(body, '$.data.search.teachers.edges') AS INTEGER) AS edges
    FROM teacher_pages
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
      AND coalesce(json_array_length(body, '$.errors'), 0) = 0
      AND json_type(body, '$.data.search.teachers.edges') = 'ARRAY'
),
starts AS (
    SELECT crawl_id, page_id FROM (
        SELECT crawl_id, page_id, row_number() OVER (PARTITION BY crawl_id ORDER BY fetched_at, page_id) AS rn
        FROM valid WHERE cursor IS NULL
    ) WHERE rn = 1
),
succ AS (
    SELECT page_id, next_id FROM (
        SELECT p.page_id, q.page_id AS next_id,
               row_number() OVER (PARTITION BY p.page_id ORDER BY q.fetched_at, q.page_id) AS rn
        FROM valid p JOIN valid q ON p.crawl_id = q.crawl_id AND p.end_cursor = q.cursor
    ) WHERE rn = 1
),
chain(crawl_id, step, page_id, visited) AS (
    SELECT crawl_id, 0, page_id, [page_id] FROM starts
    UNION ALL
    SELECT c.crawl_id, c.step + 1, s.next_id, list_append(c.visited, s.next_id)
    FROM chain c JOIN succ s ON s.page_id = c.page_id
    WHERE NOT list_contains(c.visited, s.next_id)
)
SELECT c.crawl_id, CAST(c.step AS INTEGER) AS step, c.page_id, v.edges,
       c.step = max(c.step) OVER (PARTITION BY c.crawl_id) AS ends
FROM chain c JOIN (SELECT DISTINCT page_id, edges FROM valid) v ON v.page_id = c.page_id
