"""Grade-service feeds: course listing pages and per-course grade reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake import schemas
from courselake.functions.json import is_json_object, member_is_array

LETTERS = ["a", "ab", "b", "bc", "c", "d", "f"]


def valid_listing_page(body: F.Column) -> F.Column:
    """A listing page is usable when it is a JSON object whose ``results`` is an array."""
    return is_json_object(body) & member_is_array(body, "$.results")


def grade_listing(pages: DataFrame, distinct_pages: bool = True) -> DataFrame:
    """One row per listed course entry of every valid landed listing page.

    A page landed twice (same page_id) counts once. Values are kept as given; the
    subject abbreviations keep their order with null values dropped. Steps that
    only take a min or max per course can pass ``distinct_pages=False``: copies
    of a page are identical, so they cannot change the result, and the shuffle of
    whole page bodies is saved.
    """
    landed = pages.dropDuplicates(["page_id"]) if distinct_pages else pages
    parsed = (
        landed
        .where(valid_listing_page(F.col("body")))
        .select("page_id", "crawl_id", "page_no", F.from_json("body", schemas.LISTING_PAGE).alias("p"))
        .select("page_id", "crawl_id", "page_no", F.posexplode("p.results").alias("position", "r"))
    )
    abbreviations = F.coalesce(
        F.filter(F.transform("r.subjects", lambda s: s.getField("abbreviation")), lambda a: a.isNotNull()),
        F.array().cast("array<string>"),
    )
    return parsed.select(
        F.col("page_id").cast("bigint"),
        F.col("crawl_id").cast("bigint"),
        F.col("page_no").cast("int"),
        F.col("position").cast("int"),
        F.col("r.uuid").alias("uuid"),
        F.col("r.number").alias("number"),
        F.col("r.name").alias("name"),
        abbreviations.alias("abbreviations"),
    )


def first_listing_per_course(listing: DataFrame) -> DataFrame:
    """The first listing row of each course uuid by (page_id, position).

    Written as a min over a struct, so each task pre-aggregates before the shuffle
    and a course listed on many pages never gathers its rows in one place.
    """
    first = listing.where(F.col("uuid").isNotNull()).groupBy("uuid").agg(
        F.min(F.struct("page_id", "position", "number", "name", "abbreviations")).alias("f")
    )
    return first.select(
        "uuid",
        F.col("f.page_id").alias("page_id"),
        F.col("f.position").alias("position"),
        F.col("f.number").alias("number"),
        F.col("f.name").alias("name"),
        F.col("f.abbreviations").alias("abbreviations"),
    )


def latest_report_bodies(responses: DataFrame) -> DataFrame:
    """Per course uuid, the usable report (ok, JSON object) with the latest fetch.

    Ties go to the highest response_id. Repeated landings collapse in the same
    max-over-struct aggregate, which is combined map-side before the shuffle.
    """
    candidates = responses.where(F.col("ok") & is_json_object(F.col("body")))
    return candidates.groupBy("uuid").agg(
        F.max(F.struct("fetched_at", "response_id", "body")).alias("w")
    ).select("uuid", F.col("w.response_id").alias("response_id"), F.col("w.body").alias("body"))


def grade_reports(responses: DataFrame) -> DataFrame:
    """One parsed grade report per course uuid: cumulative and most recent counts.

    ``offerings`` is the number of offerings (0 when absent); the ``recent_*`` counts
    come from offering 0 as given and are all null without offerings.
    """
    chosen = latest_report_bodies(responses).select(
        "uuid", F.from_json("body", schemas.GRADE_REPORT).alias("r")
    )
    recent = F.get(F.col("r.courseOfferings"), 0).getField("cumulative")
    cols = [F.col("uuid"), F.col("r.courseUuid").alias("course_uuid")]
    cols += [F.col(f"r.cumulative.{x}Count").cast("bigint").alias(f"{x}_count") for x in LETTERS]
    cols.append(F.coalesce(F.size("r.courseOfferings"), F.lit(0)).cast("int").alias("offerings"))
    # size() of a null array is -1 under legacy settings; clamp to 0.
    cols[-1] = F.greatest(cols[-1], F.lit(0)).alias("offerings")
    cols += [recent.getField(f"{x}Count").cast("bigint").alias(f"recent_{x}") for x in LETTERS]
    return chosen.select(*cols)


def report_offerings(responses: DataFrame) -> DataFrame:
    """Every offering of every chosen report: uuid, offering index, term code, counts."""
    chosen = latest_report_bodies(responses).select(
        "uuid", F.from_json("body", schemas.GRADE_REPORT).alias("r")
    )
    exploded = chosen.select("uuid", F.posexplode("r.courseOfferings").alias("offering", "o"))
    cols = [F.col("uuid"), F.col("offering"), F.col("o.termCode").alias("term_code")]
    cols += [F.col(f"o.cumulative.{x}Count").cast("bigint").alias(x) for x in LETTERS]
    return exploded.select(*cols)
