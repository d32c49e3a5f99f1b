"""Teacher jobs: edges, profiles, cleaning, departments, matching and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courselake.operators import clusters, linkage
from courselake.operators import teachers as ops
from courselake.plans.catalog import build_instructors
from courselake.plans.common import inputs, output_dir, quarantine, store
from courselake.session import materialize
from courselake.sinks.match_store import refresh_matches
from courselake.sources import dumps
from courselake.sources import teachers as src
from courselake.sources.rejects import package_rejects, teacher_page_rejects


def edges(spark: SparkSession, base_dir: str) -> DataFrame:
    (pages,) = inputs(spark, base_dir, "teacher_pages")
    return src.teacher_edges(pages)


def build_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.flatten_teachers(edges(spark, base_dir))


def build_cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.clean_teachers(build_profiles(spark, base_dir))


def build_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return linkage.instructor_roster(build_instructors(spark, base_dir))


def build_matches(spark: SparkSession, base_dir: str, match_dir: str | None = None,
                  instructors: DataFrame | None = None) -> DataFrame:
    """The best roster name of every teacher.

    With ``match_dir`` the matches are stored there, and only names that are new since the
    last run are compared. Jobs that have the section instructors already pass them, so that
    package responses are parsed only once.
    """
    roster = build_roster(spark, base_dir) if instructors is None else linkage.instructor_roster(instructors)
    return match_teachers(build_cleaned(spark, base_dir), roster, match_dir)


def match_teachers(cleaned: DataFrame, roster: DataFrame, match_dir: str | None = None) -> DataFrame:
    if match_dir:
        return refresh_matches(cleaned, roster, match_dir)
    return linkage.teacher_matches(cleaned, ops.teacher_name_variants(cleaned), roster)


def teacher_edges(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every valid page into teacher edges; report error and unusable pages."""
    out = output_dir(spark, out_dir, "teacher_edges")
    (pages,) = inputs(spark, base_dir, "teacher_pages")
    quarantine(teacher_page_rejects(pages), out)
    return store(src.teacher_edges(pages).select(*src.TEACHER_EDGE_COLUMNS), f"{out}/teacher_edges")


def teachers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the teachers table, one profile per id."""
    out = output_dir(spark, out_dir, "teachers")
    return store(build_profiles(spark, base_dir), f"{out}/teachers")


def teachers_cleaned(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the cleaned teachers table."""
    out = output_dir(spark, out_dir, "teachers_cleaned")
    return store(build_cleaned(spark, base_dir), f"{out}/teachers_cleaned")


def build_teachers(spark: SparkSession, base_dir: str, out_dir: str | None = None, match_dir: str | None = None) -> DataFrame:
    """Write the teachers and the processed teachers: clean names, departments, variants, match.

    Beside them it writes how many matches each confidence band has, and the landed
    responses that could not be used. With ``match_dir`` only new names are matched.
    """
    out = output_dir(spark, out_dir, "build_teachers")
    pages, packages, aliases = inputs(spark, base_dir, "teacher_pages", "package_responses", "department_aliases")
    quarantine(teacher_page_rejects(pages).unionByName(package_rejects(packages)), out)
    profiles = store(build_profiles(spark, base_dir), f"{out}/teachers")
    cleaned = ops.clean_teachers(profiles)
    matches = materialize(match_teachers(cleaned, build_roster(spark, base_dir), match_dir), "matches")
    store(linkage.match_confidence(matches), f"{out}/match_confidence")
    processed = ops.processed_teachers(cleaned, ops.standardize_departments(profiles, aliases), matches)
    return store(processed, f"{out}/teachers_processed")


def teacher_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.teacher_name_variants(build_cleaned(spark, base_dir))


def standardize_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    (aliases,) = inputs(spark, base_dir, "department_aliases")
    return ops.standardize_departments(build_profiles(spark, base_dir), aliases)


def teachers_by_prefix(spark: SparkSession, base_dir: str, prefix: str = "Ka") -> DataFrame:
    return ops.teachers_by_prefix(build_profiles(spark, base_dir), prefix)


def popular_top_teachers(spark: SparkSession, base_dir: str, min_count: int = 50, min_rating: float = 4.0) -> DataFrame:
    return ops.popular_top_teachers(build_profiles(spark, base_dir), min_count, min_rating)


def top_rated_teachers(spark: SparkSession, base_dir: str, min_rating: float = 4.0) -> DataFrame:
    return ops.top_rated_teachers(build_profiles(spark, base_dir), min_rating)


def department_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.department_ratings(build_profiles(spark, base_dir))


def department_rating_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    (aliases,) = inputs(spark, base_dir, "department_aliases")
    t = build_profiles(spark, base_dir)
    return ops.department_rating_quantiles(t, ops.standardize_departments(t, aliases))


def teachers_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.teachers_deduped(edges(spark, base_dir))


def dump_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    (files,) = inputs(spark, base_dir, "insert_dumps")
    return dumps.dump_rows(files)


def teacher_snapshot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    (files,) = inputs(spark, base_dir, "insert_dumps")
    return ops.teacher_snapshot_changes(dumps.dump_rows(files), files, build_profiles(spark, base_dir))


def instructor_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_roster(spark, base_dir)


def teacher_matches_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    variants = ops.teacher_name_variants(build_cleaned(spark, base_dir))
    return linkage.teacher_matches_exact(variants, build_roster(spark, base_dir))


def teacher_matches(spark: SparkSession, base_dir: str, out_dir: str | None = None, match_dir: str | None = None) -> DataFrame:
    """Link every cleaned teacher to its best roster name; store the matched table."""
    out = output_dir(spark, out_dir, "teacher_matches")
    return store(build_matches(spark, base_dir, match_dir), f"{out}/teacher_matches")


def match_confidence(spark: SparkSession, base_dir: str, match_dir: str | None = None) -> DataFrame:
    return linkage.match_confidence(build_matches(spark, base_dir, match_dir))


def build_section_ratings(spark: SparkSession, base_dir: str, match_dir: str | None = None,
                          instructors: DataFrame | None = None) -> DataFrame:
    """Every section instructor with the rating of the matched teacher."""
    instructors = materialize(build_instructors(spark, base_dir) if instructors is None else instructors, "instructors")
    matches = build_matches(spark, base_dir, match_dir, instructors)
    return linkage.section_instructor_ratings(instructors, matches, build_profiles(spark, base_dir))


def section_instructor_ratings(spark: SparkSession, base_dir: str, match_dir: str | None = None) -> DataFrame:
    return build_section_ratings(spark, base_dir, match_dir)


def teacher_course_ratings(spark: SparkSession, base_dir: str, match_dir: str | None = None) -> DataFrame:
    return linkage.teacher_course_ratings(build_section_ratings(spark, base_dir, match_dir))


def distinct_instructors_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return linkage.distinct_instructors_approx(build_instructors(spark, base_dir))


def instructor_identity_clusters(spark: SparkSession, base_dir: str, match_dir: str | None = None) -> DataFrame:
    return clusters.instructor_identity_clusters(build_matches(spark, base_dir, match_dir), build_cleaned(spark, base_dir))
