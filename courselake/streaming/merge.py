"""Keyed tables that take in changes without being rewritten.

A merge replaces all rows of a set of keys. It writes only these rows, as a new part
next to the older ones, and a key's rows are those of the last part that has the key. A
key left without rows gets a marker (``_live`` false) that readers skip. Beyond
``MAX_PARTS`` parts, the newest are joined into one with every older part that is
smaller than they are together, so a row is rewritten about as often as the table doubles.

Readers find the current parts in a pointer file that is switched atomically. Parts never
change, so a DataFrame read before a merge still gives the rows from before it. One job at a
time may write to a table. Replaying a merge changes nothing.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.sinks.tables import current_version, file_system, new_version, write_pointer

MAX_PARTS = 8
LIVE = "_live"
PART = "_part"


def table_exists(spark: SparkSession, table_dir: str) -> bool:
    """True once something was merged into the keyed table at ``table_dir``."""
    return current_version(spark, table_dir) is not None


def current_parts(spark: SparkSession, table_dir: str) -> tuple[list[str], list[str]]:
    """The table's key columns and its parts, oldest first."""
    pointer = current_version(spark, table_dir)
    if pointer is None:
        return [], []
    state = json.loads(pointer)
    return state["keys"], state["parts"]


def _last_rows(spark: SparkSession, table_dir: str, keys: list[str], parts: list[str]) -> DataFrame:
    """Each key's rows and markers from the last of ``parts`` that has the key."""
    read = [spark.read.parquet(f"{table_dir}/{part}").withColumn(PART, F.lit(i)) for i, part in enumerate(parts)]
    rows = reduce(DataFrame.unionByName, read)
    if len(parts) > 1:
        # Only keys that changed since the first part need looking up, and they are few.
        changed = reduce(DataFrame.unionByName, [df.select(*keys, PART) for df in read[1:]])
        last = changed.groupBy(*[F.col(k).alias(f"_changed_{k}") for k in keys]).agg(F.max(PART).alias("_last"))
        same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_changed_{k}")) for k in keys])
        rows = rows.join(last, same_key, "left").where(F.col(PART) == F.coalesce("_last", F.lit(0))).select(*rows.columns)
    return rows.drop(PART)


def read_keyed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of a keyed table as they are now."""
    keys, parts = current_parts(spark, table_dir)
    if not parts:
        raise FileNotFoundError(f"no table at {table_dir}")
    return _last_rows(spark, table_dir, keys, parts).where(F.col(LIVE)).drop(LIVE)


def _write_part(rows: DataFrame, table_dir: str) -> str:
    part = new_version()
    rows.hint("rebalance").write.mode("errorifexists").parquet(f"{table_dir}/{part}")
    return part


def _compact(spark: SparkSession, table_dir: str, keys: list[str], parts: list[str]) -> list[str]:
    fs, path, _ = file_system(spark, table_dir)
    sizes = [fs.getContentSummary(path.suffix(f"/{part}")).getLength() for part in parts]
    first = len(parts) - 2
    while first > 0 and sizes[first - 1] < sum(sizes[first:]):
        first -= 1
    rows = _last_rows(spark, table_dir, keys, parts[first:])
    # Markers hide rows of older parts, so they may go only where there are none.
    return [*parts[:first], _write_part(rows if first else rows.where(F.col(LIVE)), table_dir)]


def replace_keys(updates: DataFrame, table_dir: str, keys: list[str], cleared_keys: DataFrame | None = None) -> None:
    """Replace all stored rows of the affected keys by their rows in ``updates``.

    The affected keys are those in ``updates`` and in ``cleared_keys``; a key that only
    ``cleared_keys`` has ends with no rows. Other keys keep theirs.
    """
    spark = updates.sparkSession
    rows = updates.withColumn(LIVE, F.lit(True))
    if cleared_keys is not None:
        markers = cleared_keys.select(*keys).distinct().withColumn(LIVE, F.lit(False))
        rows = rows.unionByName(markers, allowMissingColumns=True)
    parts = [*current_parts(spark, table_dir)[1], _write_part(rows, table_dir)]
    if len(parts) > MAX_PARTS:
        parts = _compact(spark, table_dir, keys, parts)
    write_pointer(spark, table_dir, json.dumps({"keys": keys, "parts": parts}))


def unused_parts(spark: SparkSession, table_dir: str) -> list[str]:
    """Part folders that new readers no longer use; delete them once running readers are done."""
    fs, path, _ = file_system(spark, table_dir)
    used = set(current_parts(spark, table_dir)[1])
    return sorted({s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()} - used)
