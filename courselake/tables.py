"""Access to stored tables: one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the stored table ``name`` below ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
