"""Streaming jobs over landed responses.

Each job reads a stream of landed rows (any streaming DataFrame with the landed
table's columns, e.g. a Parquet file stream of a landing folder), keeps its
progress in ``checkpoint_dir`` so that it resumes after a stop without losing or
repeating input, and upserts its result into a keyed table. Small per-key state
(a maximum per key, a count per hour) is Spark's streaming state, best kept in the
RocksDB state store; the sections job keeps its per-key versions in a stored table
instead of the stream state. Stored tables are merged batch by batch with
:func:`courselake.streaming.merge.replace_keys`, which is idempotent, so a batch
replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courselake import schemas
from courselake.functions.json import is_json_array
from courselake.sources.catalog import REQUEST_KEY
from courselake.sources.teachers import TEACHER_FIELDS, valid_teacher_page
from courselake.sinks.section_store import SECTIONS, VERSIONS, upsert_sections
from courselake.streaming.merge import read_keyed, replace_keys, table_exists

LATEST_PACKAGE_COLUMNS = REQUEST_KEY + ["response_id", "fetched_at", "packages"]
STREAM_SECTION_COLUMNS = REQUEST_KEY + ["position", "section_id", "status", "capacity", "enrolled"]


def _start(stream: DataFrame, batch_fn, checkpoint_dir: str, name: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).queryName(name)
    writer = writer.foreachBatch(batch_fn)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_packages_stream(responses: DataFrame, table_dir: str, checkpoint_dir: str,
                           available_now: bool = True) -> StreamingQuery:
    """Upsert, per request key, the usable response with the latest fetch.

    Usable: ok and a JSON-array body. The state keeps each key's maximum of
    (fetched_at, response_id), so a late older response never replaces a newer
    one and a repeated arrival changes nothing.
    """
    usable = responses.where(F.col("ok") & is_json_array(F.col("body")))
    latest = usable.groupBy(*REQUEST_KEY).agg(
        F.max(F.struct("fetched_at", "response_id", F.json_array_length("body").alias("packages"))).alias("w")
    )

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.select(
            *REQUEST_KEY,
            F.col("w.response_id").alias("response_id"),
            F.col("w.fetched_at").alias("fetched_at"),
            F.col("w.packages").cast("int").alias("packages"),
        )
        replace_keys(rows, table_dir, REQUEST_KEY)

    return _start(latest, upsert, checkpoint_dir, "latest_packages", available_now)


def sections_stream(responses: DataFrame, courses: DataFrame, table_dir: str, checkpoint_dir: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the sections table current as package responses arrive.

    Each micro-batch is merged into a stored section store (sections plus, per
    request key, the response they came from): a key's packages are replaced only
    by a newer usable response. No per-key state is held by the stream itself, and
    replaying a batch after a failure changes nothing.
    """
    spark = responses.sparkSession

    def merge(batch: DataFrame, _batch_id: int) -> None:
        upsert_sections(spark, table_dir, batch, courses)

    query = (
        responses.writeStream.option("checkpointLocation", checkpoint_dir).queryName("sections").foreachBatch(merge)
    )
    if available_now:
        query = query.trigger(availableNow=True)
    return query.start()


def hourly_rate_stream(responses: DataFrame, table_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Responses, failures and usable responses per hour of fetch time, updated as rows land.

    Responses count once, however late and in whatever order they land. There is no
    watermark, which would drop late ones, so the state store keeps every response id.
    """
    deduped = responses.dropDuplicates(["response_id"])
    counts = deduped.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.count_if(F.col("ok") & is_json_array(F.col("body"))).alias("usable"),
    )

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.select(F.col("w.start").alias("window_start"), "responses", "failed", "usable")
        replace_keys(rows, table_dir, ["window_start"])

    return _start(counts, upsert, checkpoint_dir, "hourly_rate", available_now)


def teacher_profiles_stream(pages: DataFrame, table_dir: str, checkpoint_dir: str,
                            available_now: bool = True) -> StreamingQuery:
    """One current row per teacher id from the latest valid page that lists it.

    Latest: the page with the latest fetch, then the highest page id, then the
    lowest position on the page. Error pages are skipped.
    """
    fields = ["first_name", "last_name", "department", "avg_rating", "num_ratings"]
    node = {dst: (src, t) for dst, src, t in TEACHER_FIELDS}
    valid = pages.where(valid_teacher_page(F.col("body"))).select(
        "page_id", "fetched_at",
        F.posexplode(F.from_json("body", schemas.TEACHER_PAGE).getField("data").getField("search")
                     .getField("teachers").getField("edges")).alias("position", "e"),
    )
    edges = valid.select(
        "page_id", "fetched_at", (-F.col("position")).alias("neg_position"),
        F.col("e.node.id").alias("id"),
        *[F.col(f"e.node.{node[f][0]}").cast(node[f][1]).alias(f) for f in fields],
    ).where(F.col("id").isNotNull())
    latest = edges.groupBy("id").agg(F.max(F.struct("fetched_at", "page_id", "neg_position", *fields)).alias("l"))

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.select("id", F.col("l.page_id").alias("page_id"), *[F.col(f"l.{f}").alias(f) for f in fields])
        replace_keys(rows, table_dir, ["id"])

    return _start(latest, upsert, checkpoint_dir, "teacher_profiles", available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stored(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table a streaming job maintains at ``table_dir``."""
    if table_exists(spark, f"{table_dir}/{VERSIONS}"):
        return read_keyed(spark, f"{table_dir}/{SECTIONS}").select(*STREAM_SECTION_COLUMNS)
    return read_keyed(spark, table_dir)
