"""Catalog feeds: search-response hits and enrollment-package responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake import schemas
from courselake.functions.json import is_json_array

REQUEST_KEY = ["term", "subject_code", "course_id"]


def catalog_hit_rows(catalog_hits: DataFrame) -> DataFrame:
    """One row per course hit of every search response, with its 0-based position.

    Null hit elements give no row; a course seen on several pages or terms gives
    a row per occurrence. The full hit struct is kept as ``hit`` for later steps.
    """
    exploded = catalog_hits.select(
        "response_id", "term", "page_no", F.posexplode("hits").alias("position", "hit")
    ).where(F.col("hit").isNotNull())
    breadths = F.coalesce(
        F.transform("hit.breadths", lambda b: b.getField("code")), F.array().cast("array<string>")
    )
    return exploded.select(
        F.col("response_id").cast("bigint"),
        "term",
        F.col("page_no").cast("int"),
        F.col("position").cast("int"),
        F.col("hit.courseId").alias("course_id"),
        F.col("hit.subject.subjectCode").alias("subject_code"),
        F.col("hit.catalogNumber").alias("catalog_number"),
        F.col("hit.fullCourseDesignation").alias("full_course_designation"),
        F.col("hit.title").alias("title"),
        breadths.alias("breadths"),
        "hit",
    )


CATALOG_HIT_ROW_COLUMNS = [
    "response_id", "term", "page_no", "position", "course_id", "subject_code",
    "catalog_number", "full_course_designation", "title", "breadths",
]


def usable_package_response(ok: F.Column, body: F.Column) -> F.Column:
    """A package response is usable when it succeeded and its body is a JSON array."""
    return ok & is_json_array(body)


def latest_usable_packages(responses: DataFrame) -> DataFrame:
    """Per request key, the usable response with the latest fetch (ties: highest id).

    Late landings count like others; repeated landings collapse in the aggregate.
    """
    usable = responses.where(usable_package_response(F.col("ok"), F.col("body")))
    return usable.groupBy(*REQUEST_KEY).agg(
        F.max(F.struct("fetched_at", "response_id", "body")).alias("w")
    ).select(
        *REQUEST_KEY,
        F.col("w.response_id").alias("response_id"),
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.body").alias("body"),
    )


def package_elements(responses: DataFrame) -> DataFrame:
    """One row per package of each request key's chosen response, with the parsed struct.

    Columns: request key, response_id, position (0-based) and ``pkg`` (the package).
    An empty array is a usable response that yields no rows.
    """
    latest = latest_usable_packages(responses)
    return latest.select(
        *REQUEST_KEY,
        "response_id",
        F.posexplode(F.from_json("body", schemas.PACKAGE_ARRAY)).alias("position", "pkg"),
    ).withColumn("position", F.col("position").cast("int"))


def enrollment_packages(responses: DataFrame) -> DataFrame:
    """The contract view of :func:`package_elements`: ids, flags and component count."""
    return package_elements(responses).select(
        *REQUEST_KEY,
        F.col("response_id").cast("bigint"),
        "position",
        F.col("pkg.enrollmentClassNumber").alias("section_id"),
        F.col("pkg.courseId").alias("package_course_id"),
        F.col("pkg.published").alias("published"),
        F.col("pkg.packageEnrollmentStatus.status").alias("raw_status"),
        F.greatest(F.coalesce(F.size("pkg.sections"), F.lit(0)), F.lit(0)).cast("int").alias("components"),
    )
