"""Grade statistics from landed grade reports and the course listing.

Histograms arrive already counted, so the statistics are column arithmetic on one
row per course; the only shuffles are choosing one report and one listing row per
course (both pre-aggregated map-side) and the join between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions import grades as G

LETTERS = G.LETTERS


def _cumulative(prefix: str = "", suffix: str = "_count") -> dict:
    return {x: F.col(f"{prefix}{x}{suffix}") for x in LETTERS}


def course_gpa(reports: DataFrame) -> DataFrame:
    """Unrounded cumulative GPA and student count per reported course uuid."""
    counts = _cumulative()
    return reports.select(
        "uuid", G.students(counts).alias("students"), G.gpa(counts).cast("double").alias("gpa")
    )


def recent_gpa(reports: DataFrame) -> DataFrame:
    """GPA of offering 0 as listed (the most recent); later offerings are never tried."""
    recent = _cumulative("recent_", "")
    return reports.select("uuid", G.gpa(recent).cast("double").alias("recent_gpa"))


def grade_shares(reports: DataFrame) -> DataFrame:
    """Seven unrounded grade shares (fractions 0..1) of the cumulative histogram."""
    shares = G.shares(_cumulative())
    return reports.select("uuid", *[shares[x].cast("double").alias(x) for x in LETTERS])


def median_grade(reports: DataFrame) -> DataFrame:
    """Upper median letter grade of the cumulative histogram."""
    return reports.select("uuid", G.upper_median(_cumulative()).alias("median_grade"))


COURSE_GRADE_COLUMNS = [
    "course_uuid", "course_name", "cumulative_gpa", "most_recent_gpa", "median_grade",
    "a_percentage", "ab_percentage", "b_percentage", "bc_percentage", "c_percentage",
    "d_percentage", "f_percentage",
]


def course_grade_stats(reports: DataFrame) -> DataFrame:
    """Rounded statistics per report, before fan-out to subject aliases.

    GPAs and shares are rounded half up on the exact binary value to two places;
    a share of exactly 0 becomes null while a GPA of 0 stays.
    """
    counts = _cumulative()
    shares = G.shares(counts)
    cols = [
        F.col("uuid"),
        F.col("course_uuid"),
        G.round_half_up_binary(G.gpa(counts), 3).alias("cumulative_gpa"),
        G.round_half_up_binary(G.gpa(_cumulative("recent_", "")), 3).alias("most_recent_gpa"),
        G.upper_median(counts).alias("median_grade"),
    ]
    for x in LETTERS:
        share = F.when(shares[x] != 0, shares[x])
        cols.append(G.round_half_up_binary(share, 3).alias(f"{x}_percentage"))
    return reports.where(F.col("course_uuid").isNotNull()).select(*cols)


def build_course_grades(first_listing: DataFrame, reports: DataFrame) -> DataFrame:
    """The course grade table: one row per listed course and subject alias.

    ``first_listing`` holds one listing row per uuid; reports without a course uuid
    are dropped. Statistics are computed once per course and then repeated for each
    abbreviation, named ``<abbreviation> <number>``.
    """
    stats = course_grade_stats(reports)
    joined = first_listing.select("uuid", "number", "abbreviations").join(stats, "uuid", "inner")
    exploded = joined.select("*", F.explode("abbreviations").alias("abbreviation"))
    return exploded.select(
        "course_uuid",
        F.concat_ws(" ", "abbreviation", "number").alias("course_name"),
        *COURSE_GRADE_COLUMNS[2:],
    )


def grade_summary(course_grades: DataFrame) -> DataFrame:
    """One row: total rows, means of the rounded GPAs and how many rows have each."""
    return course_grades.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.avg(F.col("cumulative_gpa").cast("double")).alias("mean_cumulative_gpa"),
        F.avg(F.col("most_recent_gpa").cast("double")).alias("mean_recent_gpa"),
        F.count("cumulative_gpa").alias("with_cumulative"),
        F.count("most_recent_gpa").alias("with_recent"),
    )


# GPA bands: lower bound of each band and its label, highest first.
GPA_BANDS = [
    (3.75, "A (3.75-4.0)"),
    (3.25, "B (3.25-3.74)"),
    (2.75, "C (2.75-3.24)"),
    (2.25, "D (2.25-2.74)"),
    (None, "F (0-2.24)"),
]


def gpa_distribution(course_grades: DataFrame) -> DataFrame:
    """Count and percent of course grade rows per cumulative GPA band, A band first.

    The grouped result has at most five rows, so the total is taken over the grouped
    rows by a window instead of a second scan of the table.
    """
    g = F.col("cumulative_gpa")
    band = None
    order = None
    for rank, (low, label) in enumerate(GPA_BANDS):
        if low is None:
            band = band.otherwise(F.lit(label))
            order = order.otherwise(F.lit(rank))
        else:
            cond = g >= F.lit(low).cast("decimal(3,2)")
            band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
            order = F.when(cond, F.lit(rank)) if order is None else order.when(cond, F.lit(rank))
    grouped = (
        course_grades.where(g.isNotNull())
        .groupBy(band.alias("grade_range"), order.alias("band_order"))
        .agg(F.count(F.lit(1)).alias("course_count"))
    )
    # Exact half-up rounding of 100 * count / total to two places, in integers.
    hundredths = F.expr("(course_count * 20000 + total) div (total * 2)")
    pct = (hundredths.cast("decimal(20,0)") / 100).cast("decimal(5,2)")
    return (
        grouped.withColumn("total", F.sum("course_count").over(Window.partitionBy()))
        .select("grade_range", "course_count", pct.alias("percentage"), "band_order")
        .orderBy("band_order")
        .drop("band_order")
    )


def hardest_courses(gpas: DataFrame, first_listing: DataFrame, n: int = 20, min_students: int = 100) -> DataFrame:
    """The ``n`` listed courses with the lowest GPA among those with enough students."""
    eligible = gpas.where((F.col("students") >= min_students) & F.col("gpa").isNotNull()).join(
        first_listing.select("uuid", "name"), "uuid", "left_semi"
    )
    top = eligible.orderBy("gpa", "uuid").limit(n)
    ranked = top.join(first_listing.select("uuid", "name"), "uuid", "left")
    return ranked.select(
        F.row_number().over(Window.orderBy("gpa", "uuid")).cast("int").alias("rank"),
        "uuid", "name", "students", "gpa",
    ).orderBy("rank")


def grade_trend_by_term(offerings: DataFrame) -> DataFrame:
    """Pooled offerings per term code: offerings counted, students and pooled GPA."""
    counts = {x: F.col(x) for x in LETTERS}
    complete = offerings.where(F.col("term_code").isNotNull())
    for x in LETTERS:
        complete = complete.where(F.col(x).isNotNull())
    grouped = complete.groupBy(F.col("term_code")).agg(
        F.count(F.lit(1)).alias("courses"),
        F.sum(G.students(counts)).alias("students"),
        F.sum(G.grade_points(counts)).alias("points"),
    )
    return grouped.select(
        "term_code",
        F.col("courses").cast("bigint"),
        F.col("students").cast("bigint"),
        F.when(F.col("students") > 0, F.col("points") / F.col("students")).cast("double").alias("pooled_gpa"),
    )


def subject_grade_summary(course_grades: DataFrame) -> DataFrame:
    """Per subject abbreviation (course name up to its last space): rows, rated, mean GPA."""
    name = F.col("course_name")
    abbreviation = F.when(F.instr(name, " ") > 0, F.regexp_extract(name, r"^(.*) [^ ]*$", 1)).otherwise(name)
    return course_grades.groupBy(abbreviation.alias("abbreviation")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("cumulative_gpa").alias("rated"),
        F.avg(F.col("cumulative_gpa").cast("double")).alias("mean_gpa"),
        F.count_if(F.col("median_grade") == "A").alias("a_heavy"),
    )


def cross_listed_courses(first_listing: DataFrame) -> DataFrame:
    """Courses listed under two or more distinct abbreviations, with their names."""
    aliases = F.array_distinct("abbreviations")
    return first_listing.select("uuid", "number", aliases.alias("aliases")).where(F.size("aliases") >= 2).select(
        "uuid", "number", "aliases",
        F.transform("aliases", lambda a: F.concat_ws(" ", a, F.col("number"))).alias("names"),
    )
