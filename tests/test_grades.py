"""Grade statistics on hand-built histograms."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courselake.functions.grades import GRADE_ORDER, round_half_up_binary
from courselake.operators import grades as ops

LETTERS = ["a", "ab", "b", "bc", "c", "d", "f"]
REPORT_DDL = ", ".join(["uuid string", "course_uuid string"] + [f"{x}_count bigint" for x in LETTERS]
                       + ["offerings int"] + [f"recent_{x} bigint" for x in LETTERS])

# Counts A, AB, B, BC, C, D, F -> GPA, median, stored shares.
CASES = [
    ((150, 120, 100, 80, 50, 20, 10), "3.09", "AB", ["0.28", "0.23", "0.19", "0.15", "0.09", "0.04", "0.02"]),
    ((1, 0, 0, 0, 0, 0, 1), "2.00", "A", ["0.50", None, None, None, None, None, "0.50"]),
    ((0, 0, 0, 0, 0, 0, 0), None, None, [None] * 7),
    ((0, 0, 0, 0, 0, 0, 5), "0.00", "F", [None] * 6 + ["1.00"]),
    ((999, 0, 0, 0, 0, 0, 1), "4.00", "A", ["1.00", None, None, None, None, None, "0.00"]),
    ((1, 0, 7, 0, 0, 0, 0), "3.13", "B", ["0.13", None, "0.88", None, None, None, None]),
    ((3, 0, 0, 0, 0, 0, 37), "0.30", "F", ["0.07", None, None, None, None, None, "0.93"]),
]


def _reports(spark, rows):
    data = [(f"u{i}", f"c{i}", *counts, 1, *counts) for i, counts in enumerate(rows)]
    return spark.createDataFrame(data, REPORT_DDL)


def test_histogram_cases(spark):
    stats = ops.course_grade_stats(_reports(spark, [c[0] for c in CASES])).orderBy("uuid").collect()
    for (counts, gpa, median, shares), row in zip(CASES, sorted(stats, key=lambda r: int(r.uuid[1:]))):
        assert row.cumulative_gpa == (Decimal(gpa) if gpa else None), counts
        assert row.most_recent_gpa == row.cumulative_gpa
        assert row.median_grade == median, counts
        got = [row[f"{x}_percentage"] for x in LETTERS]
        assert got == [Decimal(s) if s else None for s in shares], counts


def test_null_count_makes_gpa_and_shares_null_but_median_counts_zero(spark):
    data = [("u", "c", 3, None, 1, 0, 0, 0, 0, 0, *([None] * 7))]
    reports = spark.createDataFrame(data, REPORT_DDL)
    row = ops.course_gpa(reports).first()
    assert row.students is None and row.gpa is None
    assert ops.median_grade(reports).first().median_grade == "A"
    shares = ops.grade_shares(reports).first()
    assert shares.a is None and shares.f is None
    assert ops.recent_gpa(reports).first().recent_gpa is None


def test_rounding_follows_the_binary_value(spark):
    df = spark.createDataFrame([(3 / 40,), (1 / 8,), (0.125 + 2,), (1 / 3,), (2 / 3,), (0.005,)], "x double")
    got = [r.r for r in df.select(round_half_up_binary(F.col("x"), 3).alias("r")).collect()]
    assert got == [Decimal("0.07"), Decimal("0.13"), Decimal("2.13"), Decimal("0.33"), Decimal("0.67"), Decimal("0.01")]


def _median_by_expansion(counts):
    by_grade = dict(zip(["A", "AB", "B", "BC", "C", "D", "F"], counts))
    students = [g for g in GRADE_ORDER for _ in range(by_grade[g])]
    return students[len(students) // 2] if students else None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=30), min_size=7, max_size=7))
def test_median_equals_expanded_list(spark, counts):
    row = ops.median_grade(_reports(spark, [tuple(counts)])).first()
    assert row.median_grade == _median_by_expansion(counts)


def test_gpa_bands_percent_and_order(spark):
    gpas = ["3.80", "3.75", "3.74", "3.25", "2.75", "2.24", "0.00", None]
    df = spark.createDataFrame([(Decimal(g) if g else None,) for g in gpas], "cumulative_gpa decimal(3,2)")
    rows = ops.gpa_distribution(df).collect()
    assert [r.grade_range for r in rows] == ["A (3.75-4.0)", "B (3.25-3.74)", "C (2.75-3.24)", "F (0-2.24)"]
    assert [r.course_count for r in rows] == [2, 2, 1, 2]
    assert [r.percentage for r in rows] == [Decimal("28.57"), Decimal("28.57"), Decimal("14.29"), Decimal("28.57")]


def test_course_grades_fan_out_per_alias(spark):
    listing = spark.createDataFrame(
        [("u1", "101A", ["MATH", "STAT"]), ("u2", "200", [])], "uuid string, number string, abbreviations array<string>"
    )
    reports = _reports(spark, [(1, 0, 0, 0, 0, 0, 1), (2, 0, 0, 0, 0, 0, 0)]).withColumn(
        "uuid", F.when(F.col("uuid") == "u0", "u1").otherwise("u2")
    )
    rows = ops.build_course_grades(listing, reports).collect()
    assert sorted(r.course_name for r in rows) == ["MATH 101A", "STAT 101A"]
