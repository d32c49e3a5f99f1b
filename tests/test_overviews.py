"""Status history, seats over time, GPA trends and the jobs that build the whole catalog."""

import json
from collections import Counter
from datetime import date, datetime

from courselake.operators.history import package_snapshots, package_status_history, seats_over_time
from courselake.operators.overviews import course_offering_trend
from courselake.plans import catalog, exports, upkeep
from courselake.sinks.tables import read_table

RESPONSE = "response_id long, term string, subject_code string, course_id string, ok boolean, body string, fetched_at timestamp_ntz"


def body(**seats):
    """A made-up package response: free seats by package number."""
    return json.dumps([{"enrollmentClassNumber": name[1:], "packageEnrollmentStatus": {"status": "OPEN" if n else "CLOSED", "availableSeats": n},
                        "sections": [{"enrollmentStatus": {"capacity": 10, "currentlyEnrolled": 10 - n}}]} for name, n in seats.items()])


def at(day, hour=12):
    return datetime(2026, 3, day, hour)


def test_history_and_seats(spark):
    def landed(*rows):
        return spark.createDataFrame([(i, "t", "s", "c", ok, text, when) for i, ok, text, when in rows], RESPONSE)

    responses = landed((5, True, body(p1=0), at(4)), (1, True, body(p1=3, p2=1), at(1)), (1, True, body(p1=3, p2=1), at(1)),
                       (3, False, None, at(2)), (2, True, body(p1=9), at(3)))
    polls = landed((2, True, body(p1=3), at(3)), (4, True, "[]", at(5, 0)), (6, True, body(p1=0), at(6)))
    history = package_status_history(package_snapshots(responses, polls))
    got = {(r.section_id, r.valid_from, r.valid_to, r.available_seats) for r in history.collect()}
    assert history.count() == 4
    assert got == {("1", at(1), at(4), 3), ("2", at(1), at(3), 1), ("1", at(4), at(5, 0), 0), ("1", at(6), None, 0)}

    days = {r.day: (r.packages, r.open_packages, r.capacity, r.enrolled) for r in seats_over_time(history).collect()}
    assert days == {date(2026, 3, 1): (2, 2, 20, 16), date(2026, 3, 3): (1, 1, 10, 7), date(2026, 3, 4): (1, 0, 10, 10),
                    date(2026, 3, 5): (0, 0, 0, 0), date(2026, 3, 6): (1, 0, 10, 10)}


def test_offering_trend_skips_offerings_without_grades(spark):
    rows = [("u", 0, "9", 1, 0, 0, 0, 0, 0, 0), ("u", 1, None, 0, 0, 0, 0, 0, 0, 0), ("u", 2, "7", None, 0, 0, 0, 0, 0, 0),
            ("u", 3, "9", 0, 0, 1, 0, 0, 0, 1)]
    offerings = spark.createDataFrame(rows, "uuid string, offering int, term_code string, a long, ab long, b long, bc long, c long, d long, f long")
    got = [tuple(r)[3:] for r in course_offering_trend(offerings).orderBy("position").collect()]
    assert got == [(1, 4.0, 1.5), (0, None, 1.5), (None, None, 1.5), (2, 1.5, None)]


def test_catalog_in_one_job_equals_separate_jobs(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    schedule = catalog.build_catalog(spark, base, scratch)
    for name, build in (("courses", catalog.build_courses), ("sections", catalog.build_sections),
                        ("section_instructors", catalog.build_instructors), ("section_meetings", catalog.build_meetings)):
        got, want = spark.read.parquet(f"{scratch}/{name}"), build(spark, base)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    rows = schedule.collect()
    assert len(rows) == spark.read.parquet(f"{scratch}/sections").count()
    assert sum(len(r.instructors) for r in rows) == spark.read.parquet(f"{scratch}/section_instructors").count()
    assert sum(len(r.meetings) for r in rows) == spark.read.parquet(f"{scratch}/section_meetings").count()


def test_catalog_dump_loads_back(spark, data_dir):
    base = f"{data_dir}/odd"
    back = Counter((r.table_name, tuple(r.row_values)) for r in exports.export_catalog_dump(spark, base).collect())
    want = Counter()
    for name, build in (("courses", catalog.build_courses), ("sections", catalog.build_sections),
                        ("section_instructors", catalog.build_instructors), ("section_meetings", catalog.build_meetings)):
        for r in build(spark, base).drop("course_uuid").collect():
            want[name, tuple(v if v is None or isinstance(v, str) else str(v).lower() for v in r)] += 1
    assert back == want


def test_full_refresh_replaces_all_tables(spark, data_dir, scratch):
    stamp = datetime(2026, 5, 1)
    runs = [{r.table_name: r.rows for r in upkeep.full_refresh(spark, f"{data_dir}/sf0.001", scratch, stamp).collect()} for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 8
    assert {r[0] for r in read_table(spark, f"{scratch}/rejects").select("created_at").collect()} == {stamp}
