"""Versioned Parquet tables with an atomic switch for readers.

A table is a folder of immutable versions plus a small pointer file naming the
current one. A load writes a complete new version first and then replaces the
pointer by a rename, so readers see either the old rows or the new rows, never a
mix, and a failed load leaves the old version in place. (On stores without atomic
rename the switch is a single small-object write.)
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_CURRENT"
VERSION_TIME = "%Y%m%dT%H%M%S%f"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def new_version() -> str:
    """An unused folder name that tells when it was made."""
    return f"v-{datetime.now(UTC).strftime(VERSION_TIME)}-{uuid.uuid4().hex[:8]}"


def write_pointer(spark: SparkSession, table_dir: str, version: str) -> None:
    """Make ``version``, one line of text, what readers of the table find from now on."""
    sc = spark.sparkContext
    fs, _, jvm = file_system(spark, table_dir)
    hadoop_fs = jvm.org.apache.hadoop.fs
    final = hadoop_fs.Path(f"{table_dir}/{POINTER}")
    staged = hadoop_fs.Path(f"{table_dir}/.{POINTER}-{uuid.uuid4().hex}")
    out = fs.create(staged, True)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    # FileSystem.rename never replaces a file; FileContext.rename with OVERWRITE does, atomically.
    options = sc._gateway.new_array(hadoop_fs.Options.Rename, 1)
    options[0] = hadoop_fs.Options.Rename.OVERWRITE
    context = hadoop_fs.FileContext.getFileContext(final.toUri(), sc._jsc.hadoopConfiguration())
    context.rename(staged, final, options)


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """The folder name of the current version, or None for a table never loaded."""
    fs, _, jvm = file_system(spark, table_dir)
    pointer = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{POINTER}")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of the table's current version."""
    version = current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no table at {table_dir}")
    return spark.read.parquet(f"{table_dir}/{version}")


def replace_table(df: DataFrame, table_dir: str, run_ts: datetime | None = None,
                  cluster_by: list[str] | tuple = (), created_at_col: str = "created_at") -> str:
    """Fully replace the table with ``df``; returns the new version's folder name.

    With ``run_ts`` every row is stamped with it in ``created_at_col``. Columns in
    ``cluster_by`` become the sort order inside each file, so Parquet min/max
    statistics prune reads on them the way secondary indexes would.
    """
    spark = df.sparkSession
    out = df
    if run_ts is not None:
        out = out.withColumn(created_at_col, F.lit(run_ts).cast("timestamp"))
    if cluster_by:
        out = out.sortWithinPartitions(*cluster_by)
    version = new_version()
    out.write.mode("errorifexists").parquet(f"{table_dir}/{version}")
    write_pointer(spark, table_dir, version)
    return version


def table_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every version folder of the table: ``version``, ``written_at``, ``superseded_at`` (UTC) and ``size_bytes``.

    The current version and those of loads that never became current have no
    ``superseded_at``.
    """
    fs, path, _ = file_system(spark, table_dir)
    found = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("v-"))
    times = [datetime.strptime(name.split("-")[1], VERSION_TIME) for name in found]
    current = current_version(spark, table_dir)
    last = found.index(current) if current in found else -1
    rows = [(name, at, times[i + 1] if i < last else None, fs.getContentSummary(path.suffix(f"/{name}")).getLength())
            for i, (name, at) in enumerate(zip(found, times, strict=True))]
    return spark.createDataFrame(rows, "version string, written_at timestamp_ntz, superseded_at timestamp_ntz, size_bytes long")


def removable_versions(spark: SparkSession, table_dir: str, longest_read: timedelta, now: datetime | None = None) -> DataFrame:
    """Versions that no reader can still be using, since they were replaced over ``longest_read`` ago.

    The library never deletes them itself. ``now`` is in UTC.
    """
    before = (now or datetime.now(UTC).replace(tzinfo=None)) - longest_read
    return table_versions(spark, table_dir).where(F.col("superseded_at") < F.lit(before).cast("timestamp_ntz"))
