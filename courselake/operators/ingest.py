"""Landing-level checks: request outcomes, late landings, listing gaps and cursor chains."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.json import is_json_array, is_json_object, member_is_array
from courselake.session import materialize
from courselake.sources.catalog import REQUEST_KEY
from courselake.sources.teachers import valid_teacher_page


def ingest_outcomes(responses: DataFrame) -> DataFrame:
    """Per term: requested keys, keys whose final response succeeded, failures, packages.

    The success flag and package count are computed before the shuffle, so only a
    few numbers per response, not the bodies, travel to the per-key aggregate.
    """
    usable = F.col("ok") & is_json_array(F.col("body"))
    per_response = responses.select(
        *REQUEST_KEY, "fetched_at", "response_id",
        usable.alias("usable"), F.json_array_length("body").alias("n"),
    )
    final = per_response.groupBy(*REQUEST_KEY).agg(
        F.max(F.struct("fetched_at", "response_id", "usable", "n")).alias("f")
    )
    return final.groupBy("term").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("f.usable")).alias("succeeded"),
        F.count_if(~F.col("f.usable")).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("f.usable"), F.col("f.n"))), F.lit(0)).cast("bigint").alias("packages"),
    )


def late_landings(responses: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Responses that landed more than ``threshold_hours`` after they were fetched."""
    micros = F.expr("timestampdiff(MICROSECOND, fetched_at, landed_at)")
    delayed = responses.select(
        "response_id", "term", "subject_code", "course_id", "fetched_at", "landed_at",
        (micros / F.lit(3_600_000_000)).cast("double").alias("delay_hours"),
    ).where(micros > F.lit(int(threshold_hours * 3_600_000_000)))
    return delayed.dropDuplicates(["response_id"])


def crawl_gaps(pages: DataFrame) -> DataFrame:
    """Per listing crawl: pages landed, highest page, missing and invalid pages, last page."""
    body = F.col("body")
    valid = is_json_object(body) & member_is_array(body, "$.results")
    last = valid & F.get_json_object(body, "$.nextPageUrl").isNull()
    per_page = pages.select("crawl_id", "page_no", valid.alias("valid"), last.alias("last")).groupBy(
        "crawl_id", "page_no"
    ).agg(F.max("valid").alias("valid"), F.max("last").alias("last"))
    per_crawl = per_page.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.max("page_no").alias("max_page"),
        F.count_if(F.col("page_no") >= 1).alias("in_range"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.max("last").alias("has_last"),
    )
    missing = (F.greatest(F.col("max_page"), F.lit(0)) - F.col("in_range")).cast("bigint")
    return per_crawl.select(
        F.col("crawl_id").cast("bigint"),
        F.col("pages").cast("bigint"),
        F.col("max_page").cast("int"),
        missing.alias("missing"),
        F.col("invalid").cast("bigint"),
        F.col("has_last").alias("has_last"),
        ((missing == 0) & (F.col("invalid") == 0) & F.col("has_last")).alias("complete"),
    )


def teacher_crawl_chain(pages: DataFrame) -> DataFrame:
    """Each rating-site crawl's page chain, following cursors from the first page.

    The successor of every page is found with one join; the chain positions are
    then found by pointer doubling (about log2 of the longest chain rounds of
    joins), never by walking one page per Spark job or by gathering a crawl into
    one task. A page met again ends the chain.
    """
    valid = pages.where(valid_teacher_page(F.col("body"))).select(
        "crawl_id", "page_id", "cursor", "fetched_at",
        F.get_json_object("body", "$.data.search.teachers.pageInfo.endCursor").alias("end_cursor"),
        F.json_array_length(F.get_json_object("body", "$.data.search.teachers.edges")).alias("edges"),
    )
    valid = materialize(valid.dropDuplicates(["page_id"]), "chain-pages")
    starts = valid.where(F.col("cursor").isNull()).groupBy("crawl_id").agg(
        F.min(F.struct("fetched_at", "page_id")).alias("s")
    ).select("crawl_id", F.col("s.page_id").alias("page_id"))
    succ = valid.alias("p").join(
        valid.alias("q"),
        (F.col("p.crawl_id") == F.col("q.crawl_id")) & (F.col("p.end_cursor") == F.col("q.cursor")),
    ).groupBy(F.col("p.page_id").alias("page_id")).agg(
        F.min(F.struct(F.col("q.fetched_at"), F.col("q.page_id"))).alias("n")
    ).select("page_id", F.col("n.page_id").alias("next_id"))
    longest = valid.groupBy("crawl_id").count().agg(F.max("count")).first()[0] or 0
    rounds = max(1, math.ceil(math.log2(longest + 1)))
    jumps = [materialize(succ, "chain-jumps")]
    for _ in range(rounds - 1):
        j = jumps[-1]
        doubled = j.alias("a").join(j.alias("b"), F.col("a.next_id") == F.col("b.page_id")).select(
            F.col("a.page_id").alias("page_id"), F.col("b.next_id").alias("next_id")
        )
        jumps.append(materialize(doubled, "chain-jumps"))
    reached = starts.select("crawl_id", "page_id", F.lit(0).cast("bigint").alias("step"))
    for k in range(len(jumps) - 1, -1, -1):
        moved = reached.join(jumps[k], "page_id").select(
            "crawl_id", F.col("next_id").alias("page_id"), (F.col("step") + F.lit(1 << k)).alias("step")
        )
        reached = reached.unionByName(moved).groupBy("crawl_id", "page_id").agg(F.min("step").alias("step"))
        reached = materialize(reached, "chain-steps")
    chain = reached.join(valid.select("page_id", "edges"), "page_id")
    last = chain.groupBy("crawl_id").agg(F.max("step").alias("last_step"))
    return chain.join(last, "crawl_id").select(
        F.col("crawl_id").cast("bigint"),
        F.col("step").cast("int"),
        F.col("page_id").cast("bigint"),
        F.col("edges").cast("int"),
        (F.col("step") == F.col("last_step")).alias("ends"),
    )


def unanswered(requests: DataFrame, answers: DataFrame, key: list[str]) -> DataFrame:
    """Requests without a usable answer: why not, attempts so far, and the latest answer's error and time.

    ``answers`` has ``source`` (later tables win ties) and ``reason``, null if usable, in
    place of the bodies. Copies of an answer count once.
    """
    tried = answers.distinct().groupBy(*key).agg(
        F.max(F.struct("fetched_at", "response_id", "source", "reason", "error")).alias("last"),
        F.sum("attempts").alias("tries"), F.bool_or(F.col("reason").isNull()).alias("answered"))
    wanted = requests.select(*key).dropna().distinct().join(tried, key, "left").where("answered is not true")
    return wanted.select(*key, F.when(F.col("tries").isNull(), "missing").otherwise(F.col("last.reason")).alias("reason"),
                         F.coalesce("tries", F.lit(0)).cast("bigint").alias("tries"), F.col("last.error").alias("last_error"),
                         F.col("last.fetched_at").alias("last_fetched_at"))
