"""Data-quality job: flag records that break the declared field rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courselake.operators.catalog import catalog_courses
from courselake.operators.quality import record_violations as flag_records
from courselake.plans.catalog import build_sections, hit_rows
from courselake.plans.teachers import build_cleaned


def record_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Courses, sections and cleaned teachers with their violated rules (nothing is dropped)."""
    courses = catalog_courses(hit_rows(spark, base_dir), keep_null_ids=True)
    return flag_records(courses, build_sections(spark, base_dir), build_cleaned(spark, base_dir))
