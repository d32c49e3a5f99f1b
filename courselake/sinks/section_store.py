"""A stored sections table kept current by merging batches of package responses.

Next to the sections it keeps, per request key, the response they came from. A
batch replaces a key's packages only when its latest usable response is newer
than the stored one (by fetch time, then response id), and packages that vanished
from the newer response are deleted with the rest of the key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake import schemas
from courselake.operators.catalog import SECTION_COLUMNS, catalog_sections
from courselake.sources.catalog import REQUEST_KEY, latest_usable_packages
from courselake.session import materialize
from courselake.streaming.merge import table_exists, read_keyed, replace_keys

SECTIONS = "sections"
VERSIONS = "versions"


def read_sections(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_keyed(spark, f"{store_dir}/{SECTIONS}")


def upsert_sections(spark: SparkSession, store_dir: str, responses: DataFrame, courses: DataFrame) -> DataFrame:
    """Merge a batch of landed package responses into the store; returns the changed keys."""
    latest = latest_usable_packages(responses)
    versions_dir = f"{store_dir}/{VERSIONS}"
    if table_exists(spark, versions_dir):
        stored = read_keyed(spark, versions_dir).select(
            *REQUEST_KEY, F.struct("fetched_at", "response_id").alias("stored")
        )
        candidates = latest.join(stored, REQUEST_KEY, "left")
        newer = candidates.where(
            F.col("stored").isNull() | (F.struct("fetched_at", "response_id") > F.col("stored"))
        ).drop("stored")
    else:
        newer = latest
    newer = materialize(newer, "section-batch")
    packages = newer.select(
        *REQUEST_KEY, "response_id",
        F.posexplode(F.from_json("body", schemas.PACKAGE_ARRAY)).alias("position", "pkg"),
    ).withColumn("position", F.col("position").cast("int"))
    sections = catalog_sections(packages, courses).select(*SECTION_COLUMNS)
    replace_keys(sections, f"{store_dir}/{SECTIONS}", REQUEST_KEY, cleared_keys=newer)
    replace_keys(newer.select(*REQUEST_KEY, "response_id", "fetched_at"), versions_dir, REQUEST_KEY)
    return newer.select(*REQUEST_KEY, "response_id", "fetched_at")
