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
           json_transform(json_extract(body, '$[' || i || ']'),
               '{"enrollmentClassNumber": "VARCHAR",
                 "sections": [{"type": "VARCHAR", "classMeetings": [{"meetingType": "VARCHAR", "meetingOrExamNumber": "INTEGER",
                     "meetingDays": "VARCHAR", "meetingDaysList": ["VARCHAR"], "meetingTimeStart": "BIGINT",
                     "meetingTimeEnd": "BIGINT", "building": {"buildingName": "VARCHAR"}, "room": "VARCHAR"}]}]}') AS p
    FROM chosen, range(CAST(json_array_length(body) AS BIGINT)) AS t(i)
),
components AS (
    SELECT term, subject_code, course_id, position, p.enrollmentClassNumber AS section_id, CAST(j - 1 AS INTEGER) AS component,
           p.sections[j] AS c
    FROM elements, range(1, CAST(len(coalesce(p.sections, [])) + 1 AS BIGINT)) AS t(j)
),
firsts AS (
    SELECT *, list_filter(coalesce(c.classMeetings, []), lambda m: m.meetingType = 'CLASS')[1] AS m FROM components
),
section_meetings AS (
    SELECT term, subject_code, course_id, position, component, section_id, c.type AS meeting_type,
           m.meetingOrExamNumber AS meeting_number, nullif(m.meetingDays, '') AS meeting_days,
           CASE WHEN m.meetingTimeStart IS NULL OR m.meetingTimeStart = 0 THEN NULL ELSE CAST(CASE WHEN CAST(floor(((((m.meetingTimeStart) - 21600000) % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) % 12 = 0 THEN 12 ELSE CAST(floor(((((m.meetingTimeStart) - 21600000) % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) % 12 END AS VARCHAR) || ':' || lpad(CAST(CAST(floor((((((m.meetingTimeStart) - 21600000) % 86400000) + 86400000) % 86400000 % 3600000) / 60000) AS INTEGER) AS VARCHAR), 2, '0') || CASE WHEN CAST(floor(((((m.meetingTimeStart) - 21600000) % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) < 12 THEN ' AM' ELSE ' PM' END END AS start_time,
           CASE WHEN m.meetingTimeEnd IS NULL OR m.meetingTimeEnd = 0 THEN NULL ELSE CAST(CASE WHEN CAST(floor(((((m.meetingTimeEnd) - 21600000) % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) % 12 = 0 THEN 12 ELSE CAST(floor(((((m.meetingTimeEnd) - 21600000) % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) % 12 END AS VARCHAR) || ':' || lpad(CAST(CAST(floor((((((m.meetingTimeEnd) - 21600000) % 86400000) + 86400000) % 86400000 % 3600000) / 60000) AS INTEGER) AS VARCHAR), 2, '0') || CASE WHEN CAST(floor(((((m.meetingTimeEnd) - 21600000) % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) < 12 THEN ' AM' ELSE ' PM' END END AS end_time,
           nullif(m.building.buildingName, '') AS building_name, nullif(m.room, '') AS room,
           CASE WHEN m.building IS NOT NULL THEN
                regexp_replace(coalesce(m.building.buildingName, '') || ' ' || coalesce(m.room, ''), '^\s+|\s+$', '', 'g') END AS location,
           CAST(CASE WHEN list_contains(list_transform(coalesce(m.meetingDaysList, []), lambda d: upper(d)), 'MONDAY') THEN m.meetingTimeStart END AS INTEGER) AS monday_meeting_start, CAST(CASE WHEN list_contains(list_transform(coalesce(m.meetingDaysList, []), lambda d: upper(d)), 'MONDAY') THEN m.meetingTimeEnd END AS INTEGER) AS monday_meeting_end,
           CAST(CASE WHEN list_contains(list_transform(coalesce(m.meetingDaysList, []), lambda d: upper(d)), 'TUESDAY') THEN m.meetingTimeStart END AS INTEGER) AS tuesday_meeting_start, CAST(CASE WHEN list_contains(list_transform(coalesce(m.meetingDaysList, []), lambda d: upper(d)), 'TUESDAY') THEN m.meetingTimeEnd END AS INTEGER) AS tuesday_meeting_end,
           CAST(CASE WHEN list_contains(list_transform(coalesce(m.meetingDaysList, []), lambda d: upper(d)), 'WEDNESDAY') THEN m.meetingTimeStart END AS INTEGER) AS wednesday_meeting_start, CAST(CASE WHEN list_contains(list_transform(coalesce(m.meetingDaysList, []), lambda d: upper(d)), 'WEDNESDAY') THEN m.meetingTimeEnd END AS INTEGER) AS wednesday_meeting_end,
           CAST(CASE WHEN list_contains(list_transform(coalesce(m.meetingDaysList, []), lambda d: upper(d)), 'THURSDAY') THEN m.meetingTimeStart END AS INTEGER) AS thursday_meeting_start, CAST(CASE WHEN list_contains(list_transform(coalesce(m.meetingDaysList, []), lambda d: upper(d)), 'THURSDAY') THEN m.meetingTimeEnd END AS INTEGER) AS thursday_meeting_end,
           CAST(CASE WHEN list_contains(list_transform(coalesce(m.meetingDaysList, []), lambda d: upper(d)), 'FRIDAY') THEN m.meetingTimeStart END AS INTEGER) AS friday_meeting_start, CAST(CASE WHEN list_contains(list_transform(coalesce(m.meetingDaysList, []), lambda d: upper(d)), 'FRIDAY') THEN m.meetingTimeEnd END AS INTEGER) AS friday_meeting_end
    FROM firsts WHERE m IS NOT NULL
),
instructor_elements AS (
    SELECT term, subject_code, course_id, CAST(i AS INTEGER) AS position,
           json_extract(body, '$[' || i || ']') AS p
    FROM chosen, range(CAST(json_array_length(body) AS BIGINT)) AS t(i)
),
instructor_items AS (
    SELECT term, subject_code, course_id, position, json_extract_string(p, '$.enrollmentClassNumber') AS section_id,
           CAST(j AS INTEGER) AS instructor_position,
           json_extract(p, '$.sections[0].instructors[' || j || ']') AS ins
    FROM instructor_elements, range(CAST(coalesce(json_array_length(p, '$.sections[0].instructors'), 0) AS BIGINT)) AS t(j)
),
section_instructors AS (
    SELECT term, subject_code, course_id, position, instructor_position, section_id,
           regexp_replace(coalesce(json_extract_string(ins, '$.name.first'), '') || ' ' ||
                          coalesce(json_extract_string(ins, '$.name.last'), ''), '^\s+|\s+$', '', 'g') AS instructor_name
    FROM instructor_items
),
slots AS (
    SELECT term, 'monday' AS weekday, subject_code, course_id, position, component, section_id, building_name, room,
           monday_meeting_start AS s, monday_meeting_end AS e
    FROM section_meetings WHERE monday_meeting_start IS NOT NULL
    UNION ALL
    SELECT term, 'tuesday' AS weekday, subject_code, course_id, position, component, section_id, building_name, room,
           tuesday_meeting_start AS s, tuesday_meeting_end AS e
    FROM section_meetings WHERE tuesday_meeting_start IS NOT NULL
    UNION ALL
    SELECT term, 'wednesday' AS weekday, subject_code, course_id, position, component, section_id, building_name, room,
           wednesday_meeting_start AS s, wednesday_meeting_end AS e
    FROM section_meetings WHERE wednesday_meeting_start IS NOT NULL
    UNION ALL
    SELECT term, 'thursday' AS weekday, subject_code, course_id, position, component, section_id, building_name, room,
           thursday_meeting_start AS s, thursday_meeting_end AS e
    FROM section_meetings WHERE thursday_meeting_start IS NOT NULL
    UNION ALL
    SELECT term, 'friday' AS weekday, subject_code, course_id, position, component, section_id, building_name, room,
           friday_meeting_start AS s, friday_meeting_end AS e
    FROM section_meetings WHERE friday_meeting_start IS NOT NULL
),
taught AS (
    SELECT s.*, i.instructor_name FROM slots s
    JOIN section_instructors i
      ON i.term = s.term AND i.subject_code = s.subject_code AND i.course_id = s.course_id AND i.position = s.position
    WHERE i.instructor_name <> ''
)
SELECT DISTINCT a.term, a.instructor_name, a.weekday, a.section_id AS a_section_id, b.section_id AS b_section_id
FROM taught a JOIN taught b
  ON a.term = b.term AND a.instructor_name = b.instructor_name AND a.weekday = b.weekday
 AND (a.subject_code, a.course_id, a.position) < (b.subject_code, b.course_id, b.position)
 AND a.s < b.e AND b.s < a.e
