"""Results that depend on many partitions; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from courselake.operators.components import component_labels
from courselake.operators.linkage import gestalt_score
from courselake.operators.teachers import global_rank


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_rank_equals_row_number_over_many_partitions(spark, coalesce):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        rows = spark.range(0, 200_000, 1, 16).select("id", (F.xxhash64("id") % 50).alias("x"))
        got = global_rank(rows, [F.desc("x"), F.asc("id")]).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = got.sort_values(["x", "id"], ascending=[False, True])
    assert len(got) == 200_000
    assert want["rank"].tolist() == list(range(1, 200_001))


def test_components_of_chain_star_and_pair(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1, i) for i in range(2, 50)]
    edges = spark.createDataFrame([*chain, *star, (70, 60), (70, 70), (60, 70)], "v long, u long")
    got = {r.v: r.label for r in component_labels(edges).collect()}
    assert got == {i: 100 for i in range(100, 401)} | {i: 1 for i in range(1, 50)} | {60: 60, 70: 60}


def test_components_without_links(spark):
    assert component_labels(spark.createDataFrame([], "v long, u long")).count() == 0


def test_long_names_score_like_short_ones():
    name = "ab cd ef gh " * 18
    assert gestalt_score(name, name[:-12]) > 80
