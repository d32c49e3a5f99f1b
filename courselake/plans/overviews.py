"""Jobs that combine feeds: course guide, instructor profiles, seats over time, GPA trends."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.operators import catalog as catalog_ops
from courselake.operators import history, linkage
from courselake.operators import overviews as ops
from courselake.plans.catalog import build_courses, courses_with_grades, packages
from courselake.plans.common import inputs, output_dir
from courselake.plans.grades import build_course_grades
from courselake.plans.teachers import build_section_ratings, build_profiles
from courselake.session import materialize
from courselake.sinks.history_store import add_to_history, read_history
from courselake.sources import grades as grade_feeds
from courselake.sources.rejects import package_rejects
from courselake.streaming.merge import replace_keys


def course_offering_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follow each course's GPA from offering to offering."""
    (responses,) = inputs(spark, base_dir, "grade_report_responses")
    return ops.course_offering_trend(grade_feeds.report_offerings(responses))


def course_guide(spark: SparkSession, base_dir: str, match_dir: str | None = None) -> DataFrame:
    """Give students one overview row per catalog course."""
    courses = build_courses(spark, base_dir)
    parsed = materialize(packages(spark, base_dir), "packages")
    grades = catalog_ops.courses_with_grades(courses, build_course_grades(spark, base_dir))
    ratings = linkage.teacher_course_ratings(
        build_section_ratings(spark, base_dir, match_dir, catalog_ops.section_instructors(parsed)))
    return ops.course_guide(courses, grades, catalog_ops.catalog_sections(parsed, courses), ratings)


def instructor_grade_profile(spark: SparkSession, base_dir: str, match_dir: str | None = None) -> DataFrame:
    """Compare instructors' ratings with the grades given in their courses."""
    (responses,) = inputs(spark, base_dir, "grade_report_responses")
    return ops.instructor_grade_profile(build_section_ratings(spark, base_dir, match_dir), courses_with_grades(spark, base_dir),
                                        grade_feeds.grade_reports(responses), build_profiles(spark, base_dir))


def package_status_history(spark: SparkSession, base_dir: str, out_dir: str | None = None, since: datetime | None = None) -> DataFrame:
    """Add what landed to the stored history of every status that enrollment packages had.

    With ``since``, only responses that landed then or later are read. Late ones find their
    place whatever the order of arrival, and known ones change nothing.
    """
    out = output_dir(spark, out_dir, "package_status_history")
    responses, polls = inputs(spark, base_dir, "package_responses", "package_polls")
    if since is not None:
        new = F.col("landed_at") >= F.lit(str(since)).cast("timestamp_ntz")
        responses, polls = responses.where(new), polls.where(new)
    rejects = package_rejects(responses).unionByName(package_rejects(polls, "package_polls"))
    replace_keys(rejects, f"{out}/rejects", ["source", "id"])
    add_to_history(responses, polls, out)
    return read_history(spark, out)


def seats_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart how seats fill up per term and subject."""
    return history.seats_over_time(package_status_history(spark, base_dir))
