"""Shared plumbing of the jobs: inputs, output folders and the rejects table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courselake.session import fresh_dir
from courselake.tables import load


def inputs(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, base_dir, n) for n in names]


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else fresh_dir(spark, job)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the Parquet table at ``path`` and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def quarantine(rejects: DataFrame, out: str) -> None:
    """Write the rejected landings of a job next to its output."""
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
