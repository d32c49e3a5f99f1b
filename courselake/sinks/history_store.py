"""A stored status history of enrollment packages that grows with what lands.

Beside the history it keeps the package states of every snapshot, without the bodies. New
responses, late ones too, then only change the history of their own request keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.operators.history import SNAPSHOT_KEY, package_snapshots, snapshot_states, status_runs
from courselake.session import materialize
from courselake.sources.catalog import REQUEST_KEY
from courselake.streaming.merge import read_keyed, replace_keys, table_exists

HISTORY = "history"
STATES = "snapshot_states"


def read_history(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_keyed(spark, f"{store_dir}/{HISTORY}")


def newer_than_stored(rows: DataFrame, table_dir: str, keys: list[str], version: list[str]) -> DataFrame:
    """The ``rows`` whose key is not in the table at ``table_dir``, or only with a lower ``version``."""
    spark = rows.sparkSession
    if not table_exists(spark, table_dir):
        return rows
    stored = read_keyed(spark, table_dir).select(*keys, F.struct(*version).alias("_stored")).distinct()
    return rows.join(stored, keys, "left").where(
        F.col("_stored").isNull() | (F.struct(*version) > F.col("_stored"))).select(*rows.columns)


def add_to_history(responses: DataFrame, polls: DataFrame, store_dir: str) -> DataFrame:
    """Take newly landed responses into the stored history; returns the request keys it changed."""
    spark, states_dir = responses.sparkSession, f"{store_dir}/{STATES}"
    snapshots = newer_than_stored(package_snapshots(responses, polls), states_dir, SNAPSHOT_KEY, ["response_id", "polled"])
    new = materialize(snapshot_states(snapshots), "snapshot-states")
    changed = new.select(*REQUEST_KEY).distinct()
    states = new
    if table_exists(spark, states_dir):
        kept = read_keyed(spark, states_dir).join(changed, REQUEST_KEY, "left_semi").join(new.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_anti")
        states = kept.unionByName(new)
    # The states come last: a run that breaks off before them is repeated as a whole.
    replace_keys(status_runs(states), f"{store_dir}/{HISTORY}", REQUEST_KEY, cleared_keys=changed)
    replace_keys(new, states_dir, SNAPSHOT_KEY)
    return changed
