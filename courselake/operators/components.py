"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("v", "u").unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))


def _hang_on_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of every node to the least node among them and itself.

    Either its larger neighbours move, or the smaller ones and the node itself. The
    least node is found by a grouped minimum and joined back, so a node with very many
    neighbours is never gathered in one place.
    """
    around = _both_ways(edges)
    if not larger:
        around = around.where("u < v")
    least = around.groupBy("v").agg(F.min("u").alias("least")).withColumn("least", F.least("least", "v"))
    moved = around.join(least, "v")
    if larger:
        return moved.where("u > v").select(F.col("u").alias("v"), F.col("least").alias("u")).distinct()
    return moved.select(F.col("u").alias("v"), F.col("least").alias("u")).unionByName(
        least.select("v", F.col("least").alias("u"))).where("u < v").distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """The least node of the component (``label``) for every linked node ``v``.

    ``edges`` has comparable nodes ``v`` and ``u``, in either order; links of a node to
    itself and nulls are ignored. Both steps halve long chains, so the number of passes
    grows with the logarithm of the longest one; they repeat until nothing moves.
    """
    links = materialize(edges.where("u != v").select(F.greatest("v", "u").alias("v"), F.least("v", "u").alias("u")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "u"))).first()
        if state == before:
            break
        before = state
        links = materialize(_hang_on_least(_hang_on_least(links, larger=True), larger=False), "links")
    return links.select("v", F.col("u").alias("label")).unionByName(links.select(F.col("u").alias("v"), F.col("u").alias("label")).distinct())
