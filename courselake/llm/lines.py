"""Drop lines that many documents carry, such as menus and notices, but keep each one once.

A line stays in the document with the largest id that holds it. Documents are therefore
taken in batches from the largest ids down: a batch keeps the lines that no batch before
it has kept, and adds their hashes to an index of sorted runs. Every run holds new hashes
only, so merging runs never has to compare them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.session import fresh_dir, materialize

#: Two 64-bit hashes tell lines apart.
KEY = ["a", "b"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands for documents without an id, which come before all others.
NO_ID = -(2 ** 63)


class LineRuns:
    """Hashes of kept lines in sorted runs; ``fan_in`` runs of a level merge into one of the next.

    A run is bucketed and sorted by hash, so a batch is shuffled and sorted once and then
    merged with run after run, and the runs themselves never move.
    """

    def __init__(self, spark: SparkSession, fan_in: int = 4):
        self.spark, self.fan_in = spark, fan_in
        self.folder = fresh_dir(spark, "line-runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = [[]]
        self.names: list[str] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _write(self, rows: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        rows.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY).option(
            "path", f"{self.folder}/{name}").saveAsTable(name)
        self.names.append(name)
        return self.spark.table(name)

    def add(self, lines: DataFrame) -> None:
        """Keep those of ``lines`` (distinct hashes ``a`` and ``b``, and ``doc``) that no run has yet."""
        new = reduce(lambda left, run: left.join(run.hint("merge"), KEY, "left_anti"), self.runs(), lines)
        self.levels[0].append(self._write(new))
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fan_in:
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(self._write(reduce(DataFrame.unionByName, level)))
                level.clear()

    def forget(self) -> None:
        """Take the runs out of the catalog; their files stay in the shared folder."""
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.names.clear()


def split_lines(text: Column) -> Column:
    """The lines of a text; null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without white space at its ends, with A to Z lower-cased."""
    bare = F.btrim(line, F.lit(" \t\n\v\f\r"))
    # Lower-casing is much faster, and the same for text that has ASCII characters only.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _hashes(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def in_many_documents(lines: DataFrame, min_docs: int) -> DataFrame:
    """The rows of ``lines`` whose hash at least ``min_docs`` rows carry.

    Those hashes are written first. So Spark knows their size, broadcasts them if they are
    few, and can otherwise split the rows of a hash that very many documents have.
    """
    many = lines.groupBy(*KEY).count().where(F.col("count") >= min_docs).select(*KEY)
    return lines.join(materialize(many, "frequent-lines"), KEY, "left_semi")


def index_kept_lines(common: DataFrame, batches: int) -> LineRuns:
    """For every line of ``common`` the largest ``doc`` that has it, as runs of ``a``, ``b`` and ``doc``."""
    shares = [i / batches for i in range(1, batches)]
    edges = common.agg(F.percentile_approx("doc", shares).alias("at")).first()["at"] or []
    runs, above = LineRuns(common.sparkSession), None
    for edge in [*sorted(set(edges), reverse=True), None]:
        batch = common if edge is None else common.where(F.col("doc") > edge)
        batch = batch if above is None else batch.where(F.col("doc") <= above)
        runs.add(batch.groupBy(*KEY).agg(F.max("doc").alias("doc")))
        above = edge
    return runs


def drop_common_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 6,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept``, the text without common lines, and ``n_dropped``, how many were dropped.

    Lines are compared without white space at their ends and without regard to the case of
    A to Z. Those of at least ``min_chars`` characters that occur in ``min_docs`` documents
    go, except from the document with the largest id that has them, which keeps all of its
    copies. Null texts are empty. Rows that share an id are one document, as are all rows
    without an id. Columns named ``kept`` and ``n_dropped`` are replaced, all others stay.
    """
    rows = docs.drop("kept", "n_dropped").select(F.struct("*").alias("row"))
    text = F.col("row")[text_col].cast("string")
    rows = rows.select("row", F.coalesce(F.col("row")[id_col].cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("body"))
    long_keys = F.filter(F.transform(split_lines(text), line_key), lambda key: F.char_length(key) >= min_chars)
    found = rows.select("doc", "body", F.explode(F.array_distinct(F.transform(long_keys, _hashes))).alias("key"))
    found = materialize(found.select("doc", "body", "key.*"), "lines")
    # Rows can share an id, so documents are counted again among the few lines that are left.
    common = materialize(in_many_documents(found, min_docs), "common-lines")
    counted = materialize(in_many_documents(common.select("doc", *KEY).distinct(), min_docs), "counted-lines")
    index = index_kept_lines(counted, batches)
    gone = common.join(counted, ["doc", *KEY], "left_semi").join(
        reduce(DataFrame.unionByName, index.runs()), ["doc", *KEY], "left_anti")
    gone = materialize(gone.groupBy("doc", "body").agg(F.collect_set(F.struct(*KEY)).alias("gone")), "dropped-lines")
    index.forget()
    lines = split_lines(text)
    stay = F.filter(lines, lambda line: ~F.array_contains(F.col("gone"), _hashes(line_key(line))))
    stay = F.when(F.col("gone").isNull(), lines).otherwise(stay)
    return rows.join(gone, ["doc", "body"], "left").select("row", lines.alias("lines"), stay.alias("stay")).select(
        "row.*", F.array_join("stay", "\n").alias("kept"), (F.size("lines") - F.size("stay")).cast("long").alias("n_dropped"))
