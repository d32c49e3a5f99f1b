"""Connected components of teacher profiles and roster names.

Teachers link to their matched roster name, and teachers that share a full name
link to each other. Instead of emitting every pair of a shared name (quadratic in
the group), each teacher links to one hidden node per full name, which gives the
same components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.operators.components import component_labels

TEACHER, ROSTER, NAME = "teacher", "roster", "name"


def _node(kind: str, value) -> F.Column:
    return F.struct(F.lit(kind).alias("kind"), value.alias("node"))


def identity_edges(matches: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Links ``v``, ``u`` between (kind, node) structs."""
    to_roster = matches.where(F.col("best_course_match") != "").select(
        _node(TEACHER, F.col("id")).alias("v"), _node(ROSTER, F.col("best_course_match")).alias("u")
    )
    to_name = cleaned.where(F.col("full_name") != "").select(
        _node(TEACHER, F.col("id")).alias("v"), _node(NAME, F.col("full_name")).alias("u")
    )
    return to_roster.unionByName(to_name)


def instructor_identity_clusters(matches: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Teachers and roster names in components of at least two of them.

    Columns: node, kind ('teacher' or 'roster'), cluster (smallest teacher id of
    the component) and size (teachers and roster names in it).
    """
    parts = component_labels(identity_edges(matches, cleaned))
    teacher = F.when(F.col("v.kind") == TEACHER, F.col("v.node"))
    names = parts.groupBy("label").agg(F.min(teacher).alias("cluster"))
    visible = parts.where(F.col("v.kind") != NAME).join(names, "label").select(
        F.col("v.node").alias("node"), F.col("v.kind").alias("kind"), "cluster"
    )
    sizes = visible.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return visible.join(sizes.where(F.col("size") >= 2), "cluster").select("node", "kind", "cluster", "size")
