"""Catalog jobs: courses, sections and their child tables, and catalog reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courselake.operators import catalog as ops
from courselake.operators import schedule
from courselake.operators.history import last_packages
from courselake.plans.common import inputs, output_dir, quarantine, store
from courselake.plans.grades import build_course_grades
from courselake.session import materialize
from courselake.sources import catalog as src
from courselake.sources.rejects import package_rejects


def hit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    (hits,) = inputs(spark, base_dir, "catalog_hits")
    return src.catalog_hit_rows(hits)


def build_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.catalog_courses(hit_rows(spark, base_dir))


def packages(spark: SparkSession, base_dir: str) -> DataFrame:
    (responses,) = inputs(spark, base_dir, "package_responses")
    return src.package_elements(responses)


def build_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.catalog_sections(packages(spark, base_dir), build_courses(spark, base_dir))


def build_instructors(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.section_instructors(packages(spark, base_dir))


def build_meetings(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.section_meetings(packages(spark, base_dir))


def catalog_hit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return hit_rows(spark, base_dir).select(*src.CATALOG_HIT_ROW_COLUMNS)


def catalog_courses(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the courses table."""
    out = output_dir(spark, out_dir, "catalog_courses")
    return store(build_courses(spark, base_dir), f"{out}/courses")


def enrollment_packages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the chosen package responses; quarantine failed, non-array and unparsable bodies."""
    out = output_dir(spark, out_dir, "enrollment_packages")
    (responses,) = inputs(spark, base_dir, "package_responses")
    quarantine(package_rejects(responses), out)
    return store(src.enrollment_packages(responses), f"{out}/enrollment_packages")


def catalog_sections(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the sections table."""
    out = output_dir(spark, out_dir, "catalog_sections")
    return store(build_sections(spark, base_dir), f"{out}/sections")


def section_instructors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the section instructors table."""
    out = output_dir(spark, out_dir, "section_instructors")
    return store(build_instructors(spark, base_dir), f"{out}/section_instructors")


def section_meetings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the section meetings table."""
    out = output_dir(spark, out_dir, "section_meetings")
    return store(build_meetings(spark, base_dir), f"{out}/section_meetings")


def build_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store all four catalog tables from one parse of the feeds; return the class schedule."""
    out = output_dir(spark, out_dir, "build_catalog")
    (responses,) = inputs(spark, base_dir, "package_responses")
    quarantine(package_rejects(responses), out)
    parsed = materialize(src.package_elements(responses), "packages")
    courses = store(build_courses(spark, base_dir), f"{out}/courses")
    return ops.class_schedule(
        courses,
        store(ops.catalog_sections(parsed, courses), f"{out}/sections"),
        store(ops.section_instructors(parsed), f"{out}/section_instructors"),
        store(ops.section_meetings(parsed), f"{out}/section_meetings"),
    )


def meeting_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.meeting_labels(packages(spark, base_dir))


def offered_courses(spark: SparkSession, base_dir: str, term: str | None = None) -> DataFrame:
    return ops.offered_courses(build_courses(spark, base_dir), packages(spark, base_dir), term)


def first_catalog_hits(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    return ops.first_catalog_hits(hit_rows(spark, base_dir), n)


def courses_with_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.courses_with_grades(build_courses(spark, base_dir), build_course_grades(spark, base_dir))


def term_catalog_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.term_catalog_changes(build_courses(spark, base_dir))


def credit_load_by_subject(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.credit_load_by_subject(build_courses(spark, base_dir))


def seat_availability_by_subject(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.seat_availability_by_subject(build_sections(spark, base_dir))


def waitlist_pressure(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    return ops.waitlist_pressure(build_sections(spark, base_dir), n)


def instructor_load(spark: SparkSession, base_dir: str) -> DataFrame:
    pk = packages(spark, base_dir)
    sections = ops.catalog_sections(pk, build_courses(spark, base_dir))
    return ops.instructor_load(ops.section_instructors(pk), sections)


def room_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return schedule.room_conflicts(build_meetings(spark, base_dir))


def instructor_schedule_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    pk = packages(spark, base_dir)
    return schedule.instructor_schedule_conflicts(ops.section_meetings(pk), ops.section_instructors(pk))


def room_timetable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Show when each room is taken and free through the week, by the latest packages."""
    return schedule.room_timetable(ops.section_meetings(last_packages(*inputs(spark, base_dir, "package_responses", "package_polls"))))


def weekday_room_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return schedule.weekday_room_usage(build_meetings(spark, base_dir))
