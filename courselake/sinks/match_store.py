"""A stored table of name matches that only matches what is new.

It holds the best roster name of every teacher name seen, and the roster it was compared
with. Both are kept in one table, so a reader or a failed run never sees one without the
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.names import name_variants
from courselake.operators.linkage import best_matches, better_matches, exact_variants, with_matches
from courselake.session import materialize
from courselake.sinks.tables import current_version, read_table, replace_table

SCHEMA = "name string, in_roster boolean, variant_position int, roster_name string, score int"


def _variants(names: DataFrame) -> DataFrame:
    return names.select(F.col("id"), F.posexplode(name_variants(F.col("id"))).alias("variant_position", "variant"))


def _missing(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    return rows.join(others.select(key), key, "left_anti")


def refresh_matches(cleaned: DataFrame, roster: DataFrame, table_dir: str, cutoff: int = 80) -> DataFrame:
    """Bring the table at ``table_dir`` up to date and return the match of every teacher in ``cleaned``.

    Names that are not in the table, and those whose roster name is gone, are matched with
    the whole roster. All others only meet roster names that are new, and names with an exact
    match only look for an exact match of an earlier variant. The result equals
    matching everything anew with the same ``cutoff``; use one table for each cutoff.
    """
    spark = cleaned.sparkSession
    stored = read_table(spark, table_dir) if current_version(spark, table_dir) else spark.createDataFrame([], SCHEMA)
    old = stored.where("not in_roster").select(F.col("name").alias("id"), "variant_position", "roster_name", "score")
    old_roster = stored.where("in_roster").select(F.col("name").alias("roster_name"))
    roster = materialize(roster.select("roster_name").distinct(), "roster")
    names = materialize(cleaned.where("full_name != ''").select(F.col("full_name").alias("id")).distinct(), "names")

    gone, new_roster = _missing(old_roster, roster, "roster_name"), _missing(roster, old_roster, "roster_name")
    valid = old.join(names, "id", "left_semi").join(gone, "roster_name", "left_anti")
    valid = materialize(valid.select(*old.columns), "valid-matches")
    new_names = _missing(names, valid, "id")
    if not new_names.isEmpty() or not new_roster.isEmpty() or not gone.isEmpty() or old.count() > valid.count():
        is_exact = F.col("variant_position").isNotNull()
        earlier = exact_variants(_variants(valid.where(is_exact).select("id")), new_roster).withColumn("score", F.lit(100))
        found = valid.where("roster_name is not null").unionByName(earlier)
        for wanted, against in ((new_names, roster), (valid.where(~is_exact).select("id"), new_roster)):
            if not wanted.isEmpty() and not against.isEmpty():
                found = found.unionByName(best_matches(_variants(wanted), against, cutoff))
        # Names without a match are stored too, so that they are not tried again.
        rows = names.join(better_matches(found), "id", "left").select(
            F.col("id").alias("name"), F.lit(False).alias("in_roster"), "variant_position", "roster_name", "score")
        in_roster = roster.select(F.col("roster_name").alias("name"), F.lit(True).alias("in_roster"))
        replace_table(rows.unionByName(in_roster, allowMissingColumns=True), table_dir)
        stored = read_table(spark, table_dir)
    best = stored.where("not in_roster and roster_name is not null")
    return with_matches(cleaned, best.select(F.col("name").alias("id"), "roster_name", "score"), "full_name")
