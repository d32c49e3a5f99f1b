"""Landing jobs: the rejects table, request outcomes and crawl checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.operators import ingest
from courselake.plans.catalog import build_courses
from courselake.plans.common import inputs, output_dir, store
from courselake.sources.catalog import REQUEST_KEY
from courselake.sources.grades import grade_listing
from courselake.sources.rejects import landing_rejects as all_rejects
from courselake.sources.rejects import package_reason, report_reason


def landing_rejects(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the quarantine table of all four landed feeds."""
    out = output_dir(spark, out_dir, "landing_rejects")
    tables = inputs(spark, base_dir, "grade_course_pages", "grade_report_responses", "package_responses", "teacher_pages")
    return store(all_rejects(*tables), f"{out}/rejects")


def ingest_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    (responses,) = inputs(spark, base_dir, "package_responses")
    return ingest.ingest_outcomes(responses)


def late_landings(spark: SparkSession, base_dir: str, threshold_hours: float = 24.0) -> DataFrame:
    (responses,) = inputs(spark, base_dir, "package_responses")
    return ingest.late_landings(responses, threshold_hours)


def crawl_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    (pages,) = inputs(spark, base_dir, "grade_course_pages")
    return ingest.crawl_gaps(pages)


def teacher_crawl_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    (pages,) = inputs(spark, base_dir, "teacher_pages")
    return ingest.teacher_crawl_chain(pages)


def refetch_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """List the package and grade requests that still have no usable answer, for the next crawl."""
    pages, reports, responses, polls = inputs(
        spark, base_dir, "grade_course_pages", "grade_report_responses", "package_responses", "package_polls")
    answer = ["response_id", "fetched_at", "attempts", "error"]
    packages = responses.select(*REQUEST_KEY, *answer, package_reason().alias("reason"), F.lit(0).alias("source")).unionByName(
        polls.select(*REQUEST_KEY, *answer, package_reason().alias("reason"), F.lit(1).alias("source")))
    grades = reports.select("uuid", *answer, report_reason().alias("reason"), F.lit(0).alias("source"))
    queue = ingest.unanswered(build_courses(spark, base_dir), packages, REQUEST_KEY).withColumn("feed", F.lit("packages"))
    queue = queue.unionByName(ingest.unanswered(grade_listing(pages, distinct_pages=False), grades, ["uuid"]).withColumn("feed", F.lit("grades")),
                              allowMissingColumns=True)
    return queue.select("feed", *REQUEST_KEY, "uuid", "reason", "tries", "last_error", "last_fetched_at")
