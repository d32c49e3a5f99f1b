"""Rating-site feed: cursor-paged GraphQL search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake import schemas
from courselake.functions.json import is_json_object, member_array_length, member_is_array

EDGES_PATH = "$.data.search.teachers.edges"


def has_service_errors(body: F.Column) -> F.Column:
    """True when the page carries a non-empty ``errors`` array."""
    return F.coalesce(member_array_length(body, "$.errors"), F.lit(0)) > 0


def valid_teacher_page(body: F.Column) -> F.Column:
    """A page is usable when it parses, has no errors and its edges are an array."""
    return is_json_object(body) & ~has_service_errors(body) & member_is_array(body, EDGES_PATH)


def parsed_teacher_pages(pages: DataFrame) -> DataFrame:
    """Valid pages with their parsed body as ``p``."""
    return pages.where(valid_teacher_page(F.col("body"))).withColumn(
        "p", F.from_json("body", schemas.TEACHER_PAGE)
    )


TEACHER_FIELDS = [
    ("id", "id", "string"),
    ("legacy_id", "legacyId", "string"),
    ("first_name", "firstName", "string"),
    ("last_name", "lastName", "string"),
    ("department", "department", "string"),
    ("avg_rating", "avgRating", "double"),
    ("num_ratings", "numRatings", "int"),
    ("avg_difficulty", "avgDifficulty", "double"),
    ("would_take_again_percent", "wouldTakeAgainPercent", "double"),
]


def teacher_edges(pages: DataFrame) -> DataFrame:
    """One row per teacher edge of every valid page, values exactly as given."""
    exploded = parsed_teacher_pages(pages).select(
        "page_id", "crawl_id", "page_no", "fetched_at",
        F.posexplode("p.data.search.teachers.edges").alias("position", "e"),
    )
    return exploded.select(
        F.col("page_id").cast("bigint"),
        F.col("crawl_id").cast("bigint"),
        F.col("page_no").cast("int"),
        F.col("position").cast("int"),
        *[F.col(f"e.node.{src}").cast(t).alias(dst) for dst, src, t in TEACHER_FIELDS],
        "fetched_at",
    )


TEACHER_EDGE_COLUMNS = ["page_id", "crawl_id", "page_no", "position"] + [d for d, _, _ in TEACHER_FIELDS]
