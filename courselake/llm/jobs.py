"""Jobs over the stored tables; each takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.archives import read_archives, write_archives
from courselake.llm.contamination import benchmark_hits
from courselake.llm.fingerprints import compare_with_edits
from courselake.llm.lines import drop_common_lines, split_lines
from courselake.llm.near_duplicates import near_duplicates
from courselake.llm.packing import pack_documents
from courselake.llm.quality import ACCEPT_FROM, fit_quality, score_quality
from courselake.llm.ranking import rank_documents
from courselake.llm.repeats import remove_repeats
from courselake.llm.sharding import assign_shards
from courselake.llm.token_files import read_token_files, write_token_files
from courselake.llm.url_rules import judge_urls
from courselake.llm.whitening import whiten
from courselake.tables import load


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page's URL; a page is bad if the label of its document says so."""
    pages, labels = load(spark, sf_dir, "pages"), load(spark, sf_dir, "labels")
    labelled = pages.join(labels.withColumnRenamed("doc_id", "page_id"), "page_id").select(
        "url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return judge_urls(pages.select("page_id", "url"), labelled).select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document on one of 64 shards."""
    docs = load(spark, sf_dir, "documents").select("doc_id")
    return assign_shards(docs, [f"shard-{i:03}" for i in range(64)])


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, by runs of ten words."""
    docs = benchmark_hits(load(spark, sf_dir, "documents").select("doc_id", "text"), load(spark, sf_dir, "benchmark"))
    hit = F.size("overlap.hit").cast("long")
    return docs.select("doc_id", F.col("overlap.n_words").alias("n_words"), hit.alias("n_hit"),
                       F.size("overlap.items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def token_file_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and describe each document's ids."""
    files = write_token_files(load(spark, sf_dir, "documents"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return packing_plan(load(spark, sf_dir, "documents"))


def packing_plan(docs: DataFrame, **options: int) -> DataFrame:
    """Where each piece of each document goes, with a checksum in place of its ids; ``options`` are those of ``pack_documents``."""
    return pack_documents(docs, **options).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                       "doc_tokens", "sequence_id", "offset")


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives and read every record back through the capture index."""
    records = read_archives(write_archives(load(spark, sf_dir, "pages")), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is to be labelled good; a fifth of the labels is held out."""
    docs = load(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, load(spark, sf_dir, "labels").where(~held_out()))
    scored = score_quality(docs, model)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and a partly overwritten copy of it."""
    return compare_with_edits(load(spark, sf_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest document id."""
    return near_duplicates(load(spark, sf_dir, "documents")).select(F.col("id").alias("doc_id"), "class_id")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without passages of 100 bytes that occurred earlier."""
    docs = remove_repeats(load(spark, sf_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return rank_documents(load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark"))


def common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without lines that five or more documents have."""
    docs = drop_common_lines(load(spark, sf_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.size(split_lines(F.col("text"))).cast("long").alias("n_lines"), "n_dropped",
                       F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the eight largest principal components, each with variance 1.

    ``deviation`` is null where it is too large for a 64-bit integer.
    """
    rows = whiten(load(spark, sf_dir, "embeddings").select("vec_id", "embedding"))
    return rows.select("vec_id", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "explained", "identity_error",
                       F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", "place").alias("explained"), "identity_error")
