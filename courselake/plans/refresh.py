"""Bring stored tables up to date with what has landed since the last run.

Tables made of package responses change only for the request keys that have new ones (and
for the courses that the catalog changed). The grade table, the courses and the teachers
are rebuilt, but only if their own feeds have new rows.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.operators import catalog, grades, linkage, teachers
from courselake.operators.history import last_snapshots, packages_of
from courselake.plans.common import inputs, output_dir
from courselake.session import materialize
from courselake.sinks.history_store import HISTORY, add_to_history, newer_than_stored
from courselake.sinks.match_store import refresh_matches
from courselake.sinks.tables import current_version, read_table, replace_table
from courselake.sources.catalog import REQUEST_KEY, catalog_hit_rows
from courselake.sources.grades import first_listing_per_course, grade_listing, grade_reports
from courselake.sources.rejects import landing_rejects, package_rejects
from courselake.sources.teachers import teacher_edges
from courselake.streaming.merge import read_keyed, replace_keys, table_exists

FEEDS = ("grade_course_pages", "grade_report_responses", "catalog_hits", "package_responses", "package_polls", "teacher_pages")
#: Tables merged by request key; the others are replaced as a whole.
KEYED = {"sections": "sections", "section_instructors": "section_instructors", "section_meetings": "section_meetings",
         "package_status_history": f"package_status/{HISTORY}"}
WHOLE = ("course_grades", "courses", "teachers", "teachers_cleaned")


def stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables below ``root`` as they are now, by name; later runs do not change these DataFrames."""
    keyed = {name: read_keyed(spark, f"{root}/{path}") for name, path in KEYED.items() if table_exists(spark, f"{root}/{path}")}
    return keyed | {name: read_table(spark, f"{root}/{name}") for name in WHOLE if current_version(spark, f"{root}/{name}")}


def differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each row that one side holds more often than the other; ``more`` says how much more ``after`` does."""
    sides = before.withColumn("more", F.lit(-1)).unionByName(after.withColumn("more", F.lit(1)))
    return sides.groupBy(*before.columns).agg(F.sum("more").alias("more")).where("more != 0")


def change_report(name: str, before: DataFrame, after: DataFrame, changed: DataFrame | None) -> DataFrame:
    """Rows before and after, added and removed; only the request keys in ``changed`` are compared, if given."""
    def row(df: DataFrame, **measures: Column) -> DataFrame:
        zero = F.lit(0).cast("long")
        return df.agg(*[F.coalesce(measures.get(c, zero), zero).alias(c) for c in ("rows_before", "rows_after", "added", "removed")])

    old, new = (df if changed is None else df.join(changed, REQUEST_KEY, "left_semi").select(*df.columns) for df in (before, after))
    parts = [row(before, rows_before=F.count("*")), row(after, rows_after=F.count("*")),
             row(differences(old, new), added=F.sum(F.greatest("more", F.lit(0))), removed=F.sum(F.greatest(-F.col("more"), F.lit(0))))]
    total = reduce(DataFrame.unionByName, parts).agg(*[F.sum(c).alias(c) for c in parts[0].columns])
    return total.select(F.lit(name).alias("table_name"), "*")


def take_in(spark: SparkSession, landed: dict[str, DataFrame], new: dict[str, DataFrame], root: str) -> DataFrame:
    """Update the tables below ``root`` by the ``new`` rows of each feed; returns the request keys that changed.

    ``landed`` has all rows of each feed, the new ones included. A run that breaks off can
    be repeated: what tells new from known rows is stored after the tables that follow from it.
    """
    arrived = {name for name, rows in new.items() if not rows.isEmpty()}
    rejects = landing_rejects(new["grade_course_pages"], new["grade_report_responses"], new["package_responses"], new["teacher_pages"])
    replace_keys(rejects.unionByName(package_rejects(new["package_polls"], "package_polls")), f"{root}/rejects", ["source", "id"])

    def due(table: str, *feeds: str) -> bool:
        return bool(arrived & set(feeds)) or current_version(spark, f"{root}/{table}") is None

    if due("course_grades", "grade_course_pages", "grade_report_responses"):
        listing = first_listing_per_course(grade_listing(landed["grade_course_pages"], distinct_pages=False))
        replace_table(grades.build_course_grades(listing, grade_reports(landed["grade_report_responses"])), f"{root}/course_grades")
    if due("teachers", "teacher_pages"):
        replace_table(teachers.flatten_teachers(teacher_edges(landed["teacher_pages"])), f"{root}/teachers")

    status_changed = add_to_history(new["package_responses"], new["package_polls"], f"{root}/package_status")
    last_dir, version = f"{root}/last_snapshots", ["fetched_at", "response_id", "polled"]
    newer = materialize(newer_than_stored(last_snapshots(new["package_responses"], new["package_polls"]), last_dir, REQUEST_KEY, version), "snapshots")
    snapshots = newer
    courses = read_table(spark, f"{root}/courses") if current_version(spark, f"{root}/courses") else None
    if due("courses", "catalog_hits"):
        before, courses = courses, materialize(catalog.catalog_courses(catalog_hit_rows(landed["catalog_hits"])), "courses")
        if before is not None and table_exists(spark, last_dir):
            key = ["term", "course_id", "course_uuid"]
            moved = differences(before.select(*key), courses.select(*key)).select("term", "course_id").distinct()
            known = read_keyed(spark, last_dir).join(newer, REQUEST_KEY, "left_anti")
            snapshots = newer.unionByName(known.join(moved, ["term", "course_id"], "left_semi").select(*newer.columns))

    changed = materialize(snapshots.select(*REQUEST_KEY), "changed-keys")
    packages = materialize(packages_of(snapshots), "packages")
    for name, rows in (("sections", catalog.catalog_sections(packages, courses)),
                       ("section_instructors", catalog.section_instructors(packages)),
                       ("section_meetings", catalog.section_meetings(packages))):
        replace_keys(rows, f"{root}/{name}", REQUEST_KEY, cleared_keys=changed)
    cleaned = teachers.clean_teachers(read_table(spark, f"{root}/teachers"))
    roster = linkage.instructor_roster(read_keyed(spark, f"{root}/section_instructors"))
    matches = refresh_matches(cleaned, roster, f"{root}/matches").select("id", "best_course_match", "match_score")
    replace_table(cleaned.join(matches, "id", "left"), f"{root}/teachers_cleaned")

    replace_keys(newer, last_dir, REQUEST_KEY)
    if due("courses", "catalog_hits"):
        replace_table(courses, f"{root}/courses")
    return changed.unionByName(status_changed).distinct()


def incremental_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        since: datetime = datetime(2026, 4, 15)) -> DataFrame:
    """Take in what landed at or after ``since`` and report how each stored table changed.

    The first run in a folder starts by building the tables from what landed before
    ``since``. Taking in the same rows again changes nothing.
    """
    root = output_dir(spark, out_dir, "incremental_refresh")
    landed = dict(zip(FEEDS, inputs(spark, base_dir, *FEEDS), strict=True))
    start = F.lit(str(since)).cast("timestamp_ntz")
    at = {name: F.col("landed_at" if "landed_at" in df.columns else "fetched_at") for name, df in landed.items()}
    if current_version(spark, f"{root}/courses") is None:
        earlier = {name: df.where(at[name] < start) for name, df in landed.items()}
        take_in(spark, earlier, earlier, root)
    before = stored_tables(spark, root)
    changed = materialize(take_in(spark, landed, {name: df.where(at[name] >= start) for name, df in landed.items()}, root), "changed-keys")
    after = stored_tables(spark, root)
    return reduce(DataFrame.unionByName, [
        change_report(name, before[name], after[name], changed if name in KEYED else None) for name in before])
