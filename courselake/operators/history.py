"""How enrollment packages change from one landed response to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake import schemas
from courselake.operators.catalog import flatten_sections
from courselake.sources.catalog import REQUEST_KEY, usable_package_response

SNAPSHOT_KEY = [*REQUEST_KEY, "fetched_at"]
STATE = ["status", "available_seats", "waitlist_total", "capacity", "enrolled"]


def _usable(responses: DataFrame, polls: DataFrame) -> DataFrame:
    columns = [*REQUEST_KEY, "fetched_at", "response_id", "ok", "body"]
    landed = responses.select(*columns, F.lit(0).alias("polled")).unionByName(polls.select(*columns, F.lit(1).alias("polled")))
    return landed.where(usable_package_response(F.col("ok"), F.col("body")))


def last_snapshots(responses: DataFrame, polls: DataFrame) -> DataFrame:
    """The last usable response of each request key; ``polled`` is 1 if it is among ``polls``."""
    last = _usable(responses, polls).groupBy(*REQUEST_KEY).agg(
        F.max(F.struct("fetched_at", "response_id", "polled", "body")).alias("w"))
    return last.select(*REQUEST_KEY, "w.*")


def packages_of(snapshots: DataFrame) -> DataFrame:
    """The packages that ``snapshots`` hold, with their ``position``."""
    return snapshots.select(*REQUEST_KEY, F.posexplode(F.from_json("body", schemas.PACKAGE_ARRAY)).alias("position", "pkg"))


def last_packages(responses: DataFrame, polls: DataFrame) -> DataFrame:
    """The packages in each request key's last snapshot, with their ``position``."""
    return packages_of(last_snapshots(responses, polls))


def package_snapshots(responses: DataFrame, polls: DataFrame) -> DataFrame:
    """The usable response of each request key and fetch time.

    At equal times the highest response id counts, and of equal ids the poll's.
    """
    usable = _usable(responses, polls)
    return usable.groupBy(*SNAPSHOT_KEY).agg(F.max(F.struct("response_id", "polled", "body")).alias("w")).select(*SNAPSHOT_KEY, "w.*")


def snapshot_states(snapshots: DataFrame) -> DataFrame:
    """The state of every package in every snapshot, without the bodies.

    The first of repeated packages counts. A snapshot always has a row without a
    ``section_id`` if no package in it has one, so that it still ends what came before.
    """
    source = ["fetched_at", "response_id", "polled"]
    packages = snapshots.select(*REQUEST_KEY, *source, F.posexplode_outer(F.from_json("body", schemas.PACKAGE_ARRAY)).alias("position", "pkg"))
    return flatten_sections(packages, *source).groupBy(*REQUEST_KEY, *source, "section_id").agg(
        F.min_by(F.struct(*STATE), "position").alias("state"))


def status_runs(states: DataFrame) -> DataFrame:
    """One row per longest run of consecutive snapshots that hold a package in one state.

    ``valid_to`` is the time of the key's next snapshot after the run, null if there is
    none. A snapshot without the package ends its run.
    """
    in_time = Window.partitionBy(*REQUEST_KEY).orderBy("fetched_at")
    times = states.select(*SNAPSHOT_KEY).distinct().select(
        *SNAPSHOT_KEY, F.row_number().over(in_time).alias("turn"), F.lead("fetched_at").over(in_time).alias("next_at"))
    states = states.where(F.col("section_id").isNotNull()).join(times, SNAPSHOT_KEY)

    of_package = Window.partitionBy(*REQUEST_KEY, "section_id").orderBy("turn")
    goes_on = (F.lag("turn").over(of_package) == F.col("turn") - 1) & (F.lag("state").over(of_package) == F.col("state"))
    runs = states.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(of_package))
    return runs.groupBy(*REQUEST_KEY, "section_id", "run").agg(
        F.min("fetched_at").alias("valid_from"), F.max_by("next_at", "turn").alias("valid_to"), F.first("state").alias("state")
    ).select(*REQUEST_KEY, "section_id", "valid_from", "valid_to", "state.*")


def package_status_history(snapshots: DataFrame) -> DataFrame:
    """Every status that the packages in ``snapshots`` had, and from when to when."""
    return status_runs(snapshot_states(snapshots))


def seats_over_time(history: DataFrame) -> DataFrame:
    """Packages and seats per term and subject at the end of each day with a change.

    A history row adds its seats on the day it begins and takes them away on the day it
    ends; running sums over the daily changes give the state of each day's end.
    """
    measures = {"packages": F.lit(1), "open_packages": (F.col("status") == "OPEN").cast("int"), "capacity": F.col("capacity"),
                "enrolled": F.col("enrolled"), "waitlisted": F.col("waitlist_total")}

    def changes(at: str, sign: int) -> DataFrame:
        return history.where(F.col(at).isNotNull()).select(
            "term", "subject_code", F.to_date(at).alias("day"), *[(value * sign).cast("bigint").alias(name) for name, value in measures.items()])

    daily = changes("valid_from", 1).unionByName(changes("valid_to", -1)).groupBy("term", "subject_code", "day").agg(
        *[F.sum(name).alias(name) for name in measures])
    so_far = Window.partitionBy("term", "subject_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("term", "subject_code", "day", *[F.sum(name).over(so_far).alias(name) for name in measures])
