WITH chosen AS (
    SELECT * FROM (
        SELECT term, subject_code, course_id, response_id, body,
               row_number() OVER (PARTITION BY term, subject_code, course_id ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM package_responses
        WHERE ok AND json_valid(body) AND json_type(body) = 'ARRAY'
    ) WHERE rn = 1
),
elements AS (
    SELECT term, subject_code, course_id, CAST(i AS INTEGER) AS position,
           json_extract(body, '$[' || i || ']') AS p
    FROM chosen, range(CAST(json_array_length(body) AS BIGINT)) AS t(i)
),
firsts AS (
    SELECT term, subject_code, course_id, position,
           coalesce(json_array_length(p, '$.classMeetings'), 0) AS meetings,
           json_extract_string(p, '$.classMeetings[0].meetingDays') AS days,
           TRY_CAST(json_extract_string(p, '$.classMeetings[0].meetingTimeStart') AS BIGINT) AS s,
           TRY_CAST(json_extract_string(p, '$.classMeetings[0].meetingTimeEnd') AS BIGINT) AS e
    FROM elements
)
SELECT term, subject_code, course_id, position,
       CASE WHEN meetings > 0 THEN coalesce(days, '') || ' ' || coalesce(CASE WHEN s IS NULL OR s = 0 THEN NULL ELSE CAST(CASE WHEN CAST(floor(((((s) - 21600000) % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) % 12 = 0 THEN 12 ELSE CAST(floor(((((s) - 21600000) % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) % 12 END AS VARCHAR) || ':' || lpad(CAST(CAST(floor((((((s) - 21600000) % 86400000) + 86400000) % 86400000 % 3600000) / 60000) AS INTEGER) AS VARCHAR), 2, '0') || CASE WHEN CAST(floor(((((s) - 21600000) % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) < 12 THEN ' AM' ELSE ' PM' END END, '') || '-' ||
            coalesce(CASE WHEN e IS NULL OR e = 0 THEN NULL ELSE CAST(CASE WHEN CAST(floor(((((e) - 21600000) % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) % 12 = 0 THEN 12 ELSE CAST(floor(((((e) - 21600000) % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) % 12 END AS VARCHAR) || ':' || lpad(CAST(CAST(floor((((((e) - 21600000) % 86400000) + 86400000) % 86400000 % 3600000) / 60000) AS INTEGER) AS VARCHAR), 2, '0') || CASE WHEN CAST(floor(((((e) - 21600000) % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) < 12 THEN ' AM' ELSE ' PM' END END, '') ELSE 'Online' END AS label
FROM firsts
