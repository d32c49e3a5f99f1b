"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it kept. All but the last return the columns of
the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.contamination import benchmark_hits
from courselake.llm.jobs import held_out, packing_plan
from courselake.llm.near_duplicates import keep_one_per_class
from courselake.llm.quality import ACCEPT_FROM, fit_quality, score_quality
from courselake.llm.repeats import remove_repeats
from courselake.session import materialize
from courselake.tables import load


#: ASCII letters and digits and characters beyond ASCII, as the search for benchmark passages takes words.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, load(spark, sf_dir, "labels").where(~held_out()))
    return score_quality(docs, model, score_col="_score").where(F.col("_score") >= ACCEPT_FROM).drop("_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate class."""
    return keep_one_per_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occurred earlier; texts without any stay as they are."""
    cut = remove_repeats(docs, whole_characters=True)
    text = F.when(F.size("spans") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item; shorter items drop none."""
    items = load(spark, sf_dir, "benchmark").where(F.regexp_count("text", F.lit(WORD)) >= 10)
    return benchmark_hits(docs, items).where(F.size("overlap.hit") == 0).drop("overlap")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens.

    Workers live on after a stage with all they remember, so fewer words are kept here.
    """
    return packing_plan(docs, remembered_words=100_000)


STAGES = [
    ("quality", accept_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark overlap", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns where each piece of text was packed."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
