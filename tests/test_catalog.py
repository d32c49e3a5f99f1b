"""Catalog flattening on hand-built packages and hits."""

import json

from pyspark.sql import functions as F

from courselake import schemas
from courselake.functions.times import clock_label
from courselake.operators import catalog as ops
from courselake.operators.quality import COURSE_RULES, violations
from courselake.sources import catalog as src

RESP_DDL = ("response_id bigint, term string, subject_code string, course_id string, ok boolean, attempts int, "
            "body string, error string, fetched_at timestamp_ntz, landed_at timestamp_ntz")


def _component(cap=None, enrolled=None, meetings=(), instructors=(), mode="Classroom", ctype="LEC"):
    return {"type": ctype, "instructionMode": mode, "instructors": list(instructors),
            "enrollmentStatus": {"capacity": cap, "currentlyEnrolled": enrolled}, "classMeetings": list(meetings)}


def _packages(spark, packages):
    body = json.dumps(packages)
    df = spark.createDataFrame(
        [("t", "s", "c", 1, body)], "term string, subject_code string, course_id string, response_id bigint, body string"
    )
    return df.select("term", "subject_code", "course_id", "response_id",
                     F.posexplode(F.from_json("body", schemas.PACKAGE_ARRAY)).alias("position", "pkg"))


def test_binding_enrollment(spark):
    cases = [
        ([(200, 180), (24, 20)], (24, 20)),
        ([(24, 23), (24, 5)], (24, 23)),
        ([(0, 7), (30, 25)], (30, 25)),
        ([(0, 7), (0, 9)], (0, 7)),
        ([], (0, 0)),
        ([(None, None), (10, None)], (10, 0)),
    ]
    pk = _packages(spark, [{"enrollmentClassNumber": str(i), "sections": [_component(c, e) for c, e in comps]}
                           for i, (comps, _) in enumerate(cases)])
    rows = ops.flatten_sections(pk).orderBy("position").collect()
    assert [(r.capacity, r.enrolled) for r in rows] == [want for _, want in cases]


def test_section_defaults(spark):
    pk = _packages(spark, [
        {"enrollmentClassNumber": "1", "packageEnrollmentStatus": {"status": ""}, "sections": [_component(mode="")]},
        {"enrollmentClassNumber": "2"},
    ])
    rows = ops.flatten_sections(pk).orderBy("position").collect()
    assert [(r.status, r.instruction_mode, r.available_seats, r.is_asynchronous) for r in rows] == [
        ("UNKNOWN", "UNKNOWN", 0, False), ("UNKNOWN", "UNKNOWN", 0, False)]


def test_instructors_first_component_only(spark):
    def name(first, last):
        return {"name": {"first": first, "last": last}}

    pk = _packages(spark, [
        {"enrollmentClassNumber": "1", "sections": [_component(instructors=[name(None, "Roe"), name(None, None),
                                                                              name("Ann", " Lee")]),
                                                      _component(instructors=[name("X", "Y")])]},
        {"enrollmentClassNumber": "2", "sections": [_component(), _component(instructors=[name("X", "Y")])]},
    ])
    rows = ops.section_instructors(pk).orderBy("position", "instructor_position").collect()
    assert [(r.section_id, r.instructor_position, r.instructor_name) for r in rows] == [
        ("1", 0, "Roe"), ("1", 2, "Ann  Lee")]


def test_meetings(spark):
    def m(t, start, days, building="Hall", room="1"):
        return {
        "meetingType": t, "meetingOrExamNumber": 1, "meetingDays": "M", "meetingDaysList": days,
        "meetingTimeStart": start, "meetingTimeEnd": start + 3000000,
        "building": None if building is None else {"buildingName": building}, "room": room}

    pk = _packages(spark, [{"enrollmentClassNumber": "1", "classMeetings": [m("CLASS", 1, ["MONDAY"])], "sections": [
        _component(meetings=[m("EXAM", 100, ["MONDAY"]), m("CLASS", 54000000, ["monday", "SATURDAY"]),
                             m("CLASS", 7, ["MONDAY"])]),
        _component(meetings=[m("CLASS", 32400000, ["TUESDAY"], building=None, room="9")]),
        _component(meetings=[m("EXAM", 5, ["FRIDAY"])]),
    ]}])
    rows = ops.section_meetings(pk).orderBy("component").collect()
    assert [r.component for r in rows] == [0, 1]
    first, second = rows
    assert first.start_time == "9:00 AM" and first.monday_meeting_start == 54000000
    assert first.tuesday_meeting_start is None and first.location == "Hall 1"
    assert second.room == "9" and second.location is None and second.building_name is None
    assert second.start_time == "3:00 AM" and second.tuesday_meeting_end == 32400000 + 3000000


def test_clock_labels(spark):
    df = spark.createDataFrame([(54000000,), (32400000,), (21600000,), (64800000,), (3600000,), (0,), (None,)],
                               "t bigint")
    got = [r.l for r in df.select(clock_label(F.col("t")).alias("l")).collect()]
    assert got == ["9:00 AM", "3:00 AM", "12:00 AM", "12:00 PM", "7:00 PM", None, None]


def test_courses_and_breadths(spark):
    hit = {"courseId": "000000001", "catalogNumber": "101A", "subject": {"subjectCode": "100"},
           "breadths": [{"code": "H"}, {"code": "L"}, {"code": "Z"}], "levels": []}
    hits = spark.createDataFrame(
        [(1, "2262", 1, [hit, {**hit, "courseId": "2", "catalogNumber": "x"}, None,
                         {**hit, "courseId": "3", "catalogNumber": None}])],
        f"response_id bigint, term string, page_no int, hits array<{schemas.CATALOG_HIT.simpleString()}>",
    )
    rows = ops.catalog_courses(src.catalog_hit_rows(hits)).orderBy("course_id").collect()
    assert [r.catalog_number for r in rows] == [101, None, None]
    assert (rows[0].humanities, rows[0].literature, rows[0].social_science, rows[0].level) == ("H", "L", None, None)
    again = ops.catalog_courses(src.catalog_hit_rows(hits)).orderBy("course_id").collect()
    assert [r.course_uuid for r in rows] == [r.course_uuid for r in again]
    assert len({r.course_uuid for r in rows}) == 3


def test_courses_without_id_can_be_kept_and_flagged(spark):
    hit = {"subject": {"subjectCode": "100"}, "title": "Topics"}
    hits = spark.createDataFrame(
        [(1, "2262", 1, [{**hit, "courseId": "1"}, hit, hit])],
        f"response_id bigint, term string, page_no int, hits array<{schemas.CATALOG_HIT.simpleString()}>",
    )
    rows = src.catalog_hit_rows(hits)
    assert ops.catalog_courses(rows).count() == 1
    courses = ops.catalog_courses(rows, keep_null_ids=True).select("term", "course_id", violations(COURSE_RULES).alias("v"))
    assert {(r.course_id, tuple(r.v)) for r in courses.collect()} == {("1", ()), (None, ("course_id_required",))}


def test_usable_response_choice(spark):
    from datetime import datetime

    t = datetime(2026, 2, 1)
    late = datetime(2026, 2, 9)
    rows = [
        (1, "T", "S", "C", True, 1, "[{\"enrollmentClassNumber\": \"a\"}]", None, t, t),
        (2, "T", "S", "C", True, 1, "[{\"enrollmentClassNumber\": \"b\"}]", None, datetime(2026, 2, 2), late),
        (3, "T", "S", "C", True, 1, "{\"not\": \"array\"}", None, datetime(2026, 2, 3), t),
        (4, "T", "S", "C", False, 4, None, "boom", datetime(2026, 2, 4), t),
        (5, "T", "S", "D", True, 1, "[]", None, t, t),
        (6, "T", "S", "E", True, 1, "[{\"enrollmentClassNumber\": ", None, t, t),
    ]
    df = spark.createDataFrame(rows, RESP_DDL)
    out = src.enrollment_packages(df).collect()
    assert [(r.course_id, r.response_id, r.section_id) for r in out] == [("C", 2, "b")]
