"""Upkeep jobs: loading, backing up, purging and measuring stored tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.maintenance import upkeep
from courselake.operators import catalog as catalog_ops
from courselake.plans import catalog as catalog_plans
from courselake.plans import teachers as teacher_plans
from courselake.plans.common import inputs, output_dir, store
from courselake.plans.grades import build_course_grades
from courselake.session import materialize
from courselake.sinks.tables import read_table, replace_table
from courselake.sources.catalog import package_elements
from courselake.sources.rejects import landing_rejects
from courselake.tables import load, table_path

LOADED_GRADE_COLUMNS = ["course_uuid", "course_name", "cumulative_gpa", "median_grade"]


def load_course_grades_table(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             run_ts: datetime | None = None) -> DataFrame:
    """Fully replace the stored course grade table with a fresh build stamped ``run_ts``.

    Without ``run_ts`` the stamp is the latest fetch time of the grade reports, so a
    rerun over the same inputs gives the same table.
    """
    table_dir = f"{output_dir(spark, out_dir, 'load_course_grades')}/course_grades"
    if run_ts is None:
        (responses,) = inputs(spark, base_dir, "grade_report_responses")
        run_ts = responses.agg(F.max("fetched_at")).first()[0]
    replace_table(build_course_grades(spark, base_dir).select(*LOADED_GRADE_COLUMNS), table_dir, run_ts,
                  cluster_by=["course_name"])
    return read_table(spark, table_dir)


def full_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None, run_ts: datetime | None = None,
                 match_dir: str | None = None) -> DataFrame:
    """Replace every output table by a fresh build stamped ``run_ts``; report the rows of each.

    Without ``run_ts`` the stamp is the latest fetch time of the grade reports.
    """
    root = output_dir(spark, out_dir, "full_refresh")
    pages, reports, packages, teacher_pages = inputs(
        spark, base_dir, "grade_course_pages", "grade_report_responses", "package_responses", "teacher_pages")
    if run_ts is None:
        run_ts = reports.agg(F.max("fetched_at")).first()[0]
    parsed = materialize(package_elements(packages), "packages")
    courses = catalog_plans.build_courses(spark, base_dir)
    instructors = catalog_ops.section_instructors(parsed)
    matches = teacher_plans.build_matches(spark, base_dir, match_dir, instructors).select("id", "best_course_match", "match_score")
    tables = {
        "course_grades": build_course_grades(spark, base_dir),
        "courses": courses,
        "sections": catalog_ops.catalog_sections(parsed, courses),
        "section_instructors": instructors,
        "section_meetings": catalog_ops.section_meetings(parsed),
        "teachers": teacher_plans.build_profiles(spark, base_dir),
        "teachers_cleaned": teacher_plans.build_cleaned(spark, base_dir).join(matches, "id", "left"),
        "rejects": landing_rejects(pages, reports, packages, teacher_pages),
    }
    counts = []
    for name, df in tables.items():
        replace_table(df, f"{root}/{name}", run_ts)
        counts.append(read_table(spark, f"{root}/{name}").agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)


BACKUP_TABLES = ("grade_report_responses", "package_responses", "teacher_pages")


def backup_snapshot(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    tables: tuple[str, ...] = BACKUP_TABLES, as_of: date | None = None) -> DataFrame:
    """Write a dated copy of each named table, skipping empty ones; report what was written."""
    out = output_dir(spark, out_dir, "backups")
    frames = {name: load(spark, base_dir, name) for name in tables}
    return upkeep.backup_tables(spark, frames, out, as_of or date.today())


def purge_old_responses(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        as_of: datetime = datetime(2026, 4, 15), days: int = 30) -> DataFrame:
    """Stage the package responses as a stored table, then purge those fetched before the cutoff.

    ``folders_to_remove`` beside the table lists the version folders that still hold purged rows.
    """
    out = output_dir(spark, out_dir, "purge")
    table_dir = f"{out}/package_responses"
    (responses,) = inputs(spark, base_dir, "package_responses")
    replace_table(responses, table_dir)
    report = upkeep.purge_older_than(spark, table_dir, "fetched_at", as_of, days)
    store(upkeep.versions_with_old_rows(spark, table_dir, "fetched_at", as_of - timedelta(days=days)), f"{out}/folders_to_remove")
    return report


STATS_TABLES = ("grade_course_pages", "grade_report_responses", "catalog_hits", "package_responses",
                "teacher_pages", "insert_dumps")


def table_stats(spark: SparkSession, base_dir: str, tables: tuple[str, ...] = STATS_TABLES) -> DataFrame:
    """Row count and size in MiB of each named table below ``base_dir``."""
    return upkeep.table_stats(spark, {name: table_path(base_dir, name) for name in tables})
