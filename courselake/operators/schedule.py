"""Weekday meeting slots and their conflicts.

Overlap pairs are found with an interval join: the earlier-starting meeting of a
pair is listed under every hour bucket it covers, the later one only under the
bucket of its start, so each overlapping pair meets in exactly one bucket and
meetings far apart in time are never compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.times import WEEKDAYS

BUCKET_MS = 3_600_000
PACKAGE_KEY = ["term", "subject_code", "course_id", "position"]


def weekday_slots(meetings: DataFrame) -> DataFrame:
    """One row per meeting and weekday with a start time: weekday, start, end."""
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(day).alias("weekday"),
                     F.col(f"{day}_meeting_start").alias("start"),
                     F.col(f"{day}_meeting_end").alias("end"))
            for day in WEEKDAYS
        ])
    )
    cols = [c for c in meetings.columns if not c.endswith(("_meeting_start", "_meeting_end"))]
    return meetings.select(*cols, stacked.alias("s")).where(F.col("s.start").isNotNull()).select(
        *cols, "s.weekday", F.col("s.start").cast("bigint").alias("start"), F.col("s.end").cast("bigint").alias("end")
    )


def _overlapping_pairs(slots: DataFrame, group: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """Unordered overlapping pairs of slots sharing ``group``; one row per pair."""
    keep = list(dict.fromkeys(group + order + payload + ["start", "end"]))
    base = slots.select(*keep).where(F.col("end").isNotNull())
    left_buckets = F.sequence(
        F.floor(F.col("start") / BUCKET_MS), F.floor(F.greatest(F.col("end") - 1, F.col("start")) / BUCKET_MS)
    )
    left = base.select(*[F.col(c).alias(f"l_{c}") for c in keep], F.explode(left_buckets).alias("bucket"))
    right = base.select(*[F.col(c).alias(f"r_{c}") for c in keep], F.floor(F.col("start") / BUCKET_MS).alias("bucket"))
    on = [F.col(f"l_{g}") == F.col(f"r_{g}") for g in group] + [left["bucket"] == right["bucket"]]
    lo = F.struct(*[F.col(f"l_{c}") for c in order])
    ro = F.struct(*[F.col(f"r_{c}") for c in order])
    cond = None
    for c in on:
        cond = c if cond is None else cond & c
    joined = left.join(right, cond)
    earlier = (F.col("l_start") < F.col("r_start")) | ((F.col("l_start") == F.col("r_start")) & (lo < ro))
    overlap = (F.col("l_start") < F.col("r_end")) & (F.col("r_start") < F.col("l_end"))
    return joined.where(earlier & overlap)


def room_conflicts(meetings: DataFrame) -> DataFrame:
    """Pairs of class meetings in the same room, term and weekday whose times overlap."""
    slots = weekday_slots(meetings.where(F.col("building_name").isNotNull() & F.col("room").isNotNull()))
    order = PACKAGE_KEY[1:] + ["component"]
    pairs = _overlapping_pairs(slots, ["term", "weekday", "building_name", "room"], order, ["section_id"])
    lo = F.struct(*[F.col(f"l_{c}") for c in order])
    ro = F.struct(*[F.col(f"r_{c}") for c in order])
    left_first = lo < ro

    def pick(col: str, first: bool):
        a, b = F.col(f"l_{col}"), F.col(f"r_{col}")
        return F.when(left_first, a if first else b).otherwise(b if first else a)

    return pairs.select(
        F.col("l_term").alias("term"),
        F.col("l_weekday").alias("weekday"),
        F.col("l_building_name").alias("building_name"),
        F.col("l_room").alias("room"),
        pick("section_id", True).alias("a_section_id"),
        pick("component", True).cast("int").alias("a_component"),
        pick("section_id", False).alias("b_section_id"),
        pick("component", False).cast("int").alias("b_component"),
        (F.least("l_end", "r_end") - F.greatest("l_start", "r_start")).cast("int").alias("overlap_ms"),
    )


def instructor_schedule_conflicts(meetings: DataFrame, instructors: DataFrame) -> DataFrame:
    """Instructors teaching two different packages at overlapping times on a weekday."""
    taught = instructors.select(*PACKAGE_KEY, "instructor_name").distinct()
    slots = weekday_slots(meetings).join(taught, PACKAGE_KEY)
    order = PACKAGE_KEY[1:] + ["component"]
    pairs = _overlapping_pairs(slots, ["term", "instructor_name", "weekday"], order, ["section_id"])
    lp = F.struct(*[F.col(f"l_{c}").alias(c) for c in PACKAGE_KEY[1:]])
    rp = F.struct(*[F.col(f"r_{c}").alias(c) for c in PACKAGE_KEY[1:]])
    different = pairs.where(lp != rp)
    left_first = lp < rp
    left = F.struct(lp.alias("k"), F.col("l_section_id").alias("s"))
    right = F.struct(rp.alias("k"), F.col("r_section_id").alias("s"))
    return different.select(
        F.col("l_term").alias("term"), F.col("l_instructor_name").alias("instructor_name"),
        F.col("l_weekday").alias("weekday"),
        F.when(left_first, left).otherwise(right).alias("a"),
        F.when(left_first, right).otherwise(left).alias("b"),
    ).dropDuplicates(["term", "instructor_name", "weekday", "a", "b"]).select(
        "term", "instructor_name", "weekday",
        F.col("a.s").alias("a_section_id"), F.col("b.s").alias("b_section_id"),
    )


def room_timetable(meetings: DataFrame) -> DataFrame:
    """When each room is taken on each weekday, how many bookings overlap then, and until when it is free after.

    Packages of one course that meet in one place at one time share a booking. Bookings
    are first counted by the times at which they start and end, so however many a room
    has, only its distinct times are put in order.
    """
    room = ["term", "building_name", "room", "weekday"]
    slots = weekday_slots(meetings.where(F.col("building_name").isNotNull() & F.col("room").isNotNull())).where("end > start")
    bookings = slots.select(*room, "subject_code", "course_id", "start", "end").distinct()
    changes = F.explode(F.array(*(F.struct(F.col(at).alias("at"), F.lit(starts).alias("starts"), F.lit(1 - starts).alias("ends"))
                                  for at, starts in (("start", 1), ("end", 0)))))
    times = bookings.select(*room, changes.alias("c")).groupBy(*room, "c.at").agg(F.sum("c.starts").alias("starts"), F.sum("c.ends").alias("ends"))
    in_time = Window.partitionBy(*room).orderBy("at")
    open_now = F.sum(F.col("starts") - F.col("ends")).over(in_time)
    times = times.withColumn("open", open_now)
    begins = F.coalesce(F.lag("open").over(in_time), F.lit(0)) == 0
    times = times.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(in_time))
    periods = times.groupBy(*room, "period").agg(
        F.min("at").cast("int").alias("period_start"), F.max("at").cast("int").alias("period_end"),
        F.sum("starts").alias("bookings"), F.max("open").alias("peak"))
    later = Window.partitionBy(*room).orderBy("period_start")
    return periods.withColumn("free_until", F.lead("period_start").over(later)).drop("period")


def weekday_room_usage(meetings: DataFrame) -> DataFrame:
    """Per term, building and weekday: class meetings and booked minutes."""
    slots = weekday_slots(meetings.where(F.col("building_name").isNotNull()))
    minutes = F.coalesce(F.greatest(F.col("end") - F.col("start"), F.lit(0)), F.lit(0)) / F.lit(60000.0)
    return slots.groupBy("term", "building_name", "weekday").agg(
        F.count(F.lit(1)).alias("meetings"), F.sum(minutes).cast("double").alias("minutes")
    )
