"""Export jobs: CSV layouts and SQL insert dumps, each checked by reading the files back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from courselake import schemas
from courselake.operators import catalog as catalog_ops
from courselake.operators import teachers as teacher_ops
from courselake.plans import catalog as catalog_plans
from courselake.plans import teachers as teacher_plans
from courselake.plans.common import output_dir
from courselake.plans.grades import build_course_grades
from courselake.session import materialize
from courselake.sinks.csv import COURSE_LAYOUT, SECTION_LAYOUT, TEACHER_LAYOUT, read_csv_table, write_csv_table
from courselake.sinks.insert_dump import ROWS_DIR, write_insert_dump
from courselake.sources.dumps import read_dump_files

REPORT = StructType([
    StructField("output", StringType(), False),
    StructField("path", StringType(), False),
    StructField("rows", LongType(), True),
])

PACKAGE_KEY = ["term", "subject_code", "course_id", "position"]


def _report(parts: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """One row per written output, with the rows found when reading it back."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), F.lit(path).alias("path"), "rows")
              for name, path, df in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sections_with_instructors(sections: DataFrame, instructors: DataFrame) -> DataFrame:
    """Sections with their first-component instructors joined by a comma, in list order."""
    names = instructors.groupBy(*PACKAGE_KEY).agg(
        F.array_sort(F.collect_list(F.struct("instructor_position", "instructor_name"))).alias("i")
    ).select(*PACKAGE_KEY, F.array_join(F.transform("i", lambda x: x.getField("instructor_name")), ",").alias("instructors"))
    return sections.join(names, PACKAGE_KEY, "left")


def export_catalog_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the courses and sections tables as CSV in their layouts."""
    out = output_dir(spark, out_dir, "export_catalog_csv")
    pk = catalog_plans.packages(spark, base_dir)
    courses = catalog_plans.build_courses(spark, base_dir)
    sections = sections_with_instructors(catalog_ops.catalog_sections(pk, courses), catalog_ops.section_instructors(pk))
    write_csv_table(courses, f"{out}/courses_csv", COURSE_LAYOUT)
    write_csv_table(sections, f"{out}/sections_csv", SECTION_LAYOUT)
    course_schema = StructType([StructField(c, StringType()) for c in COURSE_LAYOUT])
    return _report([
        ("courses", f"{out}/courses_csv", read_csv_table(spark, f"{out}/courses_csv", course_schema)),
        ("sections", f"{out}/sections_csv", read_csv_table(spark, f"{out}/sections_csv", schemas.SECTION_CSV)),
    ])


def processed_teacher_layout(teachers: DataFrame, cleaned: DataFrame, matches: DataFrame) -> DataFrame:
    """Raw teacher fields, the cleaned names and full name, and the match columns."""
    extra = cleaned.select(
        "id", F.col("first_name").alias("CleanedFirstName"), F.col("last_name").alias("CleanedLastName"),
        F.col("full_name").alias("instructors"),
    ).join(matches.select("id", F.col("best_course_match").alias("BestCourseMatch"),
                          F.col("match_score").alias("MatchScore")), "id", "left")
    return teachers.join(extra, "id", "left")


def export_teacher_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None, match_dir: str | None = None) -> DataFrame:
    """Write raw and processed teachers as fully quoted CSV, the latter with match columns."""
    out = output_dir(spark, out_dir, "export_teacher_csv")
    teachers = teacher_plans.build_profiles(spark, base_dir)
    cleaned = teacher_ops.clean_teachers(teachers)
    matches = teacher_plans.build_matches(spark, base_dir, match_dir)
    write_csv_table(teachers, f"{out}/teachers_csv", TEACHER_LAYOUT, quote_all=True)
    processed = processed_teacher_layout(teachers, cleaned, matches)
    layout = TEACHER_LAYOUT + [(c, c) for c in ["CleanedFirstName", "CleanedLastName", "instructors",
                                               "BestCourseMatch", "MatchScore"]]
    write_csv_table(processed, f"{out}/teachers_processed_csv", layout, quote_all=True)
    processed_schema = StructType(schemas.TEACHER_CSV.fields + [
        StructField(c, StringType()) for c in ["CleanedFirstName", "CleanedLastName", "instructors",
                                               "BestCourseMatch", "MatchScore"]])
    return _report([
        ("teachers", f"{out}/teachers_csv", read_csv_table(spark, f"{out}/teachers_csv", schemas.TEACHER_CSV)),
        ("teachers_processed", f"{out}/teachers_processed_csv",
         read_csv_table(spark, f"{out}/teachers_processed_csv", processed_schema)),
    ])


def export_insert_dump(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       batch_rows: int = 500) -> DataFrame:
    """Export course grades, teachers and cleaned teachers as SQL dump folders."""
    out = output_dir(spark, out_dir, "export_insert_dump")
    tables = {
        "course_grades": (build_course_grades(spark, base_dir), None, ["course_name"]),
        "teachers": (teacher_plans.build_profiles(spark, base_dir), "id", ["last_name"]),
        "teachers_cleaned": (teacher_plans.build_cleaned(spark, base_dir), "id", ["last_name", "full_name"]),
    }
    parts = []
    for name, (df, key, indexes) in tables.items():
        write_insert_dump(df, f"{out}/{name}", name, batch_rows, key, indexes)
        parts.append((name, f"{out}/{name}", read_dump_files(spark, f"{out}/{name}/{ROWS_DIR}", name, df.schema)))
    return _report(parts)


def export_catalog_dump(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the four catalog tables as SQL dump folders; return the rows read back, as text."""
    out = output_dir(spark, out_dir, "export_catalog_dump")
    parsed = materialize(catalog_plans.packages(spark, base_dir), "packages")
    courses = catalog_plans.build_courses(spark, base_dir)
    tables = {
        "courses": (courses, 500, ["subject_code", "level"]),
        "sections": (catalog_ops.catalog_sections(parsed, courses), 500, ["course_id", "subject_code", "status"]),
        "section_instructors": (catalog_ops.section_instructors(parsed), 500, ["section_id", "instructor_name"]),
        "section_meetings": (catalog_ops.section_meetings(parsed), 100, []),
    }
    parts = []
    for name, (df, batch_rows, indexes) in tables.items():
        write_insert_dump(df, f"{out}/{name}", name, batch_rows, indexes=indexes)
        back = read_dump_files(spark, f"{out}/{name}/{ROWS_DIR}", name, df.schema)
        values = [F.col(c).cast("string") for c in df.columns if c != "course_uuid"]
        parts.append(back.select(F.lit(name).alias("table_name"), F.array(*values).alias("row_values")))
    return reduce(DataFrame.unionByName, parts)


def dump_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    batch_rows: int = 500) -> DataFrame:
    """Write the cleaned teachers as SQL insert files and load them back."""
    out = output_dir(spark, out_dir, "dump_round_trip")
    cleaned = teacher_plans.build_cleaned(spark, base_dir)
    write_insert_dump(cleaned, f"{out}/teachers_cleaned", "teachers_cleaned", batch_rows, "id")
    back = read_dump_files(spark, f"{out}/teachers_cleaned/{ROWS_DIR}", "teachers_cleaned", cleaned.schema)
    return back.select(*cleaned.columns)
