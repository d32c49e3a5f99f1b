"""Overviews that bring grades, seats and instructor ratings together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions import grades as G


def course_offering_trend(offerings: DataFrame) -> DataFrame:
    """GPA of every offering beside that of the nearest older one that has a GPA.

    Reports list the newest offering first, so older ones have higher positions.
    """
    counts = G.counts_from_columns("")
    older = Window.partitionBy("uuid").orderBy("position").rowsBetween(1, Window.unboundedFollowing)
    trend = offerings.select("uuid", F.col("offering").cast("int").alias("position"), F.col("term_code").cast("string").alias("term_code"),
                             G.students(counts).alias("students"), G.gpa(counts).cast("double").alias("gpa"))
    return trend.withColumn("previous_gpa", F.first("gpa", ignorenulls=True).over(older))


def course_guide(courses: DataFrame, grades: DataFrame, sections: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per catalog course with its grades, seats and instructor ratings.

    ``grades`` has a row per (term, course_id); ``ratings`` one per (term, subject_code,
    course_id). Courses without any of these stay, with nulls or zeros.
    """
    key = ["term", "subject_code", "course_id"]
    seats = sections.groupBy(*key).agg(
        F.count("*").alias("packages"), F.count_if(F.col("status") == "OPEN").alias("open_packages"), F.sum("capacity").alias("capacity"),
        F.sum("enrolled").alias("enrolled"), F.sum("waitlist_total").alias("waitlisted"))
    counts = ["packages", "open_packages", "capacity", "enrolled", "waitlisted", "rated_instructors"]
    joined = (courses.select(*key, "full_course_designation", "course_title")
              .join(grades.select("term", "course_id", "cumulative_gpa", "median_grade"), ["term", "course_id"], "left")
              .join(seats, key, "left").join(ratings, key, "left").fillna(0, counts))
    return joined.select("term", "course_id", "subject_code", "full_course_designation", "course_title", "cumulative_gpa",
                         "median_grade", *counts, "mean_rating")


def instructor_grade_profile(ratings: DataFrame, grades: DataFrame, reports: DataFrame, teachers: DataFrame) -> DataFrame:
    """Each teacher's rating beside the pooled grades of the courses they teach.

    A report counts once per teacher, however many terms or sections lead to it.
    Reports with a missing count are left out.
    """
    columns = [f"{letter}_count" for letter in G.LETTERS]
    report = reports.groupBy("course_uuid").agg(F.min_by(F.struct(*columns), "uuid").alias("r")).select(
        F.col("course_uuid").alias("grade_course_uuid"), "r.*").dropna(subset=columns)
    taught = ratings.where(F.col("teacher_id").isNotNull()).select("teacher_id", "term", "course_id").distinct()
    taught = taught.join(grades.select("term", "course_id", "grade_course_uuid"), ["term", "course_id"]).select("teacher_id", "grade_course_uuid").distinct()
    pooled = taught.join(report, "grade_course_uuid").groupBy("teacher_id").agg(
        F.count("*").alias("courses"), *[F.sum(f"{letter}_count").alias(letter) for letter in G.LETTERS])
    counts = G.counts_from_columns("")
    n = G.students(counts)
    profile = teachers.select(F.col("id").alias("teacher_id"), "avg_rating", "num_ratings")
    return pooled.join(profile, "teacher_id").select(
        "teacher_id", "avg_rating", "num_ratings", "courses", n.alias("students"), G.gpa(counts).cast("double").alias("gpa"),
        *[F.when(n > 0, counts[letter] / n).alias(f"{letter}_share") for letter in G.LETTERS])
