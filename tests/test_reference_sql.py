"""Each job with a reference SQL file beside it must match DuckDB over the same tables."""

import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

import courselake.plans
from courselake.plans import catalog, grades, landing, quality, teachers, upkeep

SQL_DIR = Path(courselake.plans.__file__).parent / "sql"

JOBS = {
    "course_gpa": grades.course_gpa,
    "recent_gpa": grades.recent_gpa,
    "grade_shares": grades.grade_shares,
    "median_grade": grades.median_grade,
    "grade_listing": grades.grade_listing,
    "grade_reports": grades.grade_reports,
    "cross_listed_courses": grades.cross_listed_courses,
    "grade_trend_by_term": grades.grade_trend_by_term,
    "course_grades": grades.course_grades,
    "grade_summary": grades.grade_summary,
    "gpa_distribution": grades.gpa_distribution,
    "subject_grade_summary": grades.subject_grade_summary,
    "hardest_courses": grades.hardest_courses,
    "catalog_hit_rows": catalog.catalog_hit_rows,
    "credit_load_by_subject": catalog.credit_load_by_subject,
    "first_catalog_hits": catalog.first_catalog_hits,
    "term_catalog_changes": catalog.term_catalog_changes,
    "ingest_outcomes": landing.ingest_outcomes,
    "late_landings": landing.late_landings,
    "crawl_gaps": landing.crawl_gaps,
    "teacher_crawl_chain": landing.teacher_crawl_chain,
    "teacher_edges": teachers.teacher_edges,
    "dump_rows": teachers.dump_rows,
    "teacher_snapshot_changes": teachers.teacher_snapshot_changes,
    "teachers": teachers.teachers,
    "teachers_deduped": teachers.teachers_deduped,
    "teachers_by_prefix": teachers.teachers_by_prefix,
    "popular_top_teachers": teachers.popular_top_teachers,
    "top_rated_teachers": teachers.top_rated_teachers,
    "department_ratings": teachers.department_ratings,
    "enrollment_packages": catalog.enrollment_packages,
    "landing_rejects": landing.landing_rejects,
    "section_instructors": catalog.section_instructors,
    "meeting_labels": catalog.meeting_labels,
    "catalog_courses": catalog.catalog_courses,
    "catalog_sections": catalog.catalog_sections,
    "seat_availability_by_subject": catalog.seat_availability_by_subject,
    "waitlist_pressure": catalog.waitlist_pressure,
    "section_meetings": catalog.section_meetings,
    "room_conflicts": catalog.room_conflicts,
    "instructor_schedule_conflicts": catalog.instructor_schedule_conflicts,
    "weekday_room_usage": catalog.weekday_room_usage,
    "offered_courses": catalog.offered_courses,
    "courses_with_grades": catalog.courses_with_grades,
    "instructor_load": catalog.instructor_load,
    "purge_old_responses": upkeep.purge_old_responses,
    "load_course_grades_table": upkeep.load_course_grades_table,
    "standardize_departments": teachers.standardize_departments,
    "refetch_queue": landing.refetch_queue,
}

TABLES = ["grade_course_pages", "grade_report_responses", "catalog_hits", "package_responses", "package_polls", "teacher_pages",
          "insert_dumps", "department_aliases"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    cols, want = _duck(folder, (SQL_DIR / f"{name}.sql").read_text())
    df = JOBS[name](spark, folder)
    assert df.columns == cols
    got = sorted((_norm(tuple(r)) for r in df.collect()), key=repr)
    want = sorted((_norm(tuple(r)) for r in want), key=repr)
    assert len(got) == len(want)
    assert got == want
