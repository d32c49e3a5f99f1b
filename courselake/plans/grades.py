"""Grade jobs: listing, reports, the course grade table and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courselake.operators import grades as ops
from courselake.plans.common import inputs, output_dir, quarantine, store
from courselake.sources import grades as src
from courselake.sources.rejects import listing_page_rejects, report_rejects


def _first_listing(spark, base_dir):
    (pages,) = inputs(spark, base_dir, "grade_course_pages")
    return src.first_listing_per_course(src.grade_listing(pages, distinct_pages=False))


def _reports(spark, base_dir):
    (responses,) = inputs(spark, base_dir, "grade_report_responses")
    return src.grade_reports(responses)


def build_course_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """The course grade table computed from the landed grade feeds (not stored)."""
    return ops.build_course_grades(_first_listing(spark, base_dir), _reports(spark, base_dir))


def grade_listing(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse listing pages into one row per listed course; quarantine unusable pages."""
    out = output_dir(spark, out_dir, "grade_listing")
    (pages,) = inputs(spark, base_dir, "grade_course_pages")
    quarantine(listing_page_rejects(pages), out)
    return store(src.grade_listing(pages), f"{out}/grade_listing")


def grade_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One parsed report per course uuid; quarantine failed and unparsable responses."""
    out = output_dir(spark, out_dir, "grade_reports")
    (responses,) = inputs(spark, base_dir, "grade_report_responses")
    quarantine(report_rejects(responses), out)
    return store(src.grade_reports(responses), f"{out}/grade_reports")


def course_grades(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the course grade table; quarantine unusable responses."""
    out = output_dir(spark, out_dir, "course_grades")
    pages, responses = inputs(spark, base_dir, "grade_course_pages", "grade_report_responses")
    quarantine(listing_page_rejects(pages).unionByName(report_rejects(responses)), out)
    first = src.first_listing_per_course(src.grade_listing(pages, distinct_pages=False))
    return store(ops.build_course_grades(first, src.grade_reports(responses)), f"{out}/course_grades")


def course_gpa(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.course_gpa(_reports(spark, base_dir))


def recent_gpa(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.recent_gpa(_reports(spark, base_dir))


def grade_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.grade_shares(_reports(spark, base_dir))


def median_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.median_grade(_reports(spark, base_dir))


def grade_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.grade_summary(build_course_grades(spark, base_dir))


def gpa_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How course grade rows spread over GPA bands."""
    return ops.gpa_distribution(build_course_grades(spark, base_dir))


def hardest_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.hardest_courses(ops.course_gpa(_reports(spark, base_dir)), _first_listing(spark, base_dir))


def grade_trend_by_term(spark: SparkSession, base_dir: str) -> DataFrame:
    (responses,) = inputs(spark, base_dir, "grade_report_responses")
    return ops.grade_trend_by_term(src.report_offerings(responses))


def subject_grade_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.subject_grade_summary(build_course_grades(spark, base_dir))


def cross_listed_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.cross_listed_courses(_first_listing(spark, base_dir))
