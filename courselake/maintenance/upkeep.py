"""Backups, restores, retention and table statistics on stored tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, LongType, StringType, StructField, StructType

from courselake.sinks.tables import read_table, replace_table, table_versions

BACKUP_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("rows", LongType(), False),
    StructField("written", BooleanType(), False),
])


def snapshot_path(out_dir: str, table_name: str, as_of: date) -> str:
    """Where the dated snapshot of a table lives."""
    return f"{out_dir.rstrip('/')}/{table_name}/as_of={as_of.isoformat()}"


def backup_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, as_of: date) -> DataFrame:
    """Write a dated full copy of each non-empty table; one report row per table.

    Emptiness is checked by reading a single row; the copy is counted while it is
    written (an observed metric), so each table is scanned once.
    """
    report = []
    for name, df in tables.items():
        if df.isEmpty():
            report.append((name, 0, False))
            continue
        seen = Observation(f"backup_{name}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            snapshot_path(out_dir, name, as_of)
        )
        rows = int(seen.get["rows"])
        report.append((name, rows, rows > 0))
    return spark.createDataFrame(report, BACKUP_SCHEMA)


def restore_backup(spark: SparkSession, out_dir: str, table_name: str, as_of: date, target_dir: str) -> DataFrame:
    """Replace every row of the stored table at ``target_dir`` by the snapshot's rows."""
    snapshot = spark.read.parquet(snapshot_path(out_dir, table_name, as_of))
    replace_table(snapshot, target_dir)
    return read_table(spark, target_dir)


PURGE_SCHEMA = StructType([StructField("deleted", LongType(), False), StructField("kept", LongType(), False)])


def purge_older_than(spark: SparkSession, table_dir: str, date_col: str, as_of: datetime,
                     days: int = 30) -> DataFrame:
    """Rewrite the stored table without rows whose ``date_col`` is before the cutoff.

    The cutoff is ``as_of`` minus ``days``; rows at the cutoff or later and rows
    with a null date stay. Deleted and kept rows are counted during the rewrite.
    """
    cutoff = as_of - timedelta(days=days)
    current = read_table(spark, table_dir)
    c = F.col(date_col)
    cutoff_lit = F.lit(cutoff).cast(current.schema[date_col].dataType)
    old = c < cutoff_lit
    seen = Observation("purge")
    observed = current.observe(
        seen,
        F.count_if(F.coalesce(old, F.lit(False))).alias("deleted"),
        F.count_if(~F.coalesce(old, F.lit(False))).alias("kept"),
    )
    replace_table(observed.where(c.isNull() | (c >= cutoff_lit)), table_dir)
    metrics = seen.get
    return spark.createDataFrame([(int(metrics["deleted"]), int(metrics["kept"]))], PURGE_SCHEMA)


def versions_with_old_rows(spark: SparkSession, table_dir: str, date_col: str, cutoff: datetime) -> DataFrame:
    """Superseded versions that still hold rows from before ``cutoff``, as ``table_versions`` lists them.

    After a purge these folders have to go before the purged rows are gone from disk.
    Only file statistics and the date column are read.
    """
    versions = table_versions(spark, table_dir)
    old = []
    for row in versions.where("superseded_at is not null").collect():
        dates = spark.read.parquet(f"{table_dir}/{row.version}").select(date_col)
        if not dates.where(F.col(date_col) < F.lit(cutoff).cast(dates.schema[date_col].dataType)).isEmpty():
            old.append(row.version)
    return versions.where(F.col("version").isin(old))


STATS_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("row_count", LongType(), True),
    StructField("size_mib", DecimalType(12, 2), True),
    StructField("error", StringType(), True),
])


def table_stats(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Row count and stored size (MiB, two places) of each named Parquet table path.

    Both come from one scan of the file metadata columns: rows are counted per data
    file and each distinct file's size is added once. A table that cannot be read
    gives an error entry and the others go on.
    """
    report = []
    for name, path in tables.items():
        try:
            per_file = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size").groupBy(
                "file_path"
            ).agg(F.count(F.lit(1)).alias("n"), F.first("file_size").alias("size"))
            totals = per_file.agg(F.sum("n").alias("rows"), F.sum("size").alias("bytes")).first()
            rows = int(totals["rows"] or 0)
            size = int(totals["bytes"] or 0)
            mib = Decimal((size * 200 + 1048576) // (2 * 1048576)) / Decimal(100)
            report.append((name, rows, mib.quantize(Decimal("0.01")), None))
        except Exception as exc:
            report.append((name, None, None, f"{type(exc).__name__}: {str(exc).splitlines()[0][:300]}"))
    return spark.createDataFrame(report, STATS_SCHEMA)
