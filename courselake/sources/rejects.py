"""The quarantine table: every landed response that no parser can use, with a reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.functions.json import is_json, is_json_array, is_json_object, member_is_array
from courselake.sources.teachers import EDGES_PATH, has_service_errors


def _reason(*checks: tuple[Column, str]) -> Column:
    expr = None
    for cond, label in checks:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _rejects(df: DataFrame, source: str, id_col: str, reason: Column) -> DataFrame:
    # Copies of one landing are identical, so the reason is the same for each copy.
    return (
        df.select(F.lit(source).alias("source"), F.col(id_col).cast("bigint").alias("id"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["source", "id"])
    )


def listing_page_rejects(pages: DataFrame) -> DataFrame:
    body = F.col("body")
    return _rejects(
        pages, "grade_course_pages", "page_id",
        _reason((~is_json(body), "not_json"),
                (~(is_json_object(body) & member_is_array(body, "$.results")), "wrong_shape")),
    )


def report_reason() -> Column:
    """Why a grade report can't be used; null if it can."""
    body = F.col("body")
    return _reason((~F.col("ok"), "failed"), (~is_json(body), "not_json"), (~is_json_object(body), "wrong_shape"))


def package_reason() -> Column:
    """Why a package response can't be used; null if it can."""
    body = F.col("body")
    return _reason((~F.col("ok"), "failed"), (~is_json(body), "not_json"), (~is_json_array(body), "wrong_shape"))


def report_rejects(responses: DataFrame) -> DataFrame:
    return _rejects(responses, "grade_report_responses", "response_id", report_reason())


def package_rejects(responses: DataFrame, source: str = "package_responses") -> DataFrame:
    """Unusable package responses; ``source`` names the table they landed in."""
    return _rejects(responses, source, "response_id", package_reason())


def teacher_page_rejects(pages: DataFrame) -> DataFrame:
    body = F.col("body")
    return _rejects(
        pages, "teacher_pages", "page_id",
        _reason((~is_json(body), "not_json"),
                (has_service_errors(body), "service_error"),
                (~(is_json_object(body) & member_is_array(body, EDGES_PATH)), "wrong_shape")),
    )


def landing_rejects(grade_pages: DataFrame, grade_responses: DataFrame,
                    package_responses: DataFrame, teacher_pages: DataFrame) -> DataFrame:
    """All rejected landings of the four landed tables: source, id, reason."""
    parts = [
        listing_page_rejects(grade_pages),
        report_rejects(grade_responses),
        package_rejects(package_responses),
        teacher_page_rejects(teacher_pages),
    ]
    return reduce(DataFrame.unionByName, parts)
