"""SQL insert dumps and CSV files: parsing and exact round trips.

The dump text and teacher rows below are made up for the tests, including the
deliberately awkward values.
"""

import glob

from pyspark.sql import functions as F

from courselake import schemas
from courselake.sinks.csv import COURSE_LAYOUT, SECTION_LAYOUT, read_csv_table, write_csv_table
from courselake.sinks.insert_dump import ROWS_DIR, insert_statements, write_insert_dump
from courselake.sources.dumps import dump_rows, read_dump_files

DUMP = """-- teacher's snapshot
DROP TABLE IF EXISTS teachers;
CREATE TABLE teachers (
  uid VARCHAR(64) PRIMARY KEY, first_name VARCHAR(100),
);
INSERT INTO teachers (uid, first_name, last_name, department, avg_rating, num_ratings, avg_difficulty, would_take_again_percent,) VALUES
('u1', 'O''Ne;il );', 'Roe', 'A, B "c"', 4.5, 3, 2.0, 'NaN'),
('u2', NULL, 'multi
line', '', -1.0, 0, NaN, NULL);
INSERT INTO teachers (last_name, uid) VALUES ('Lee', 'u3');
CREATE INDEX idx_teachers_last ON teachers(last_name);
"""


def test_dump_rows_parse(spark):
    files = spark.createDataFrame([("f1.sql", DUMP)], "file_name string, text string")
    rows = dump_rows(files).orderBy("statement", "row_in_statement").collect()
    assert [(r.statement, r.row_in_statement, r.uid) for r in rows] == [(0, 0, "u1"), (0, 1, "u2"), (1, 0, "u3")]
    a, b, c = rows
    assert a.first_name == "O'Ne;il );" and a.department == 'A, B "c"' and a.would_take_again_percent is None
    assert (a.avg_rating, a.num_ratings, a.avg_difficulty) == (4.5, 3, 2.0)
    assert b.first_name is None and b.last_name == "multi\nline" and b.department == ""
    assert b.avg_difficulty is None and b.would_take_again_percent is None and b.avg_rating == -1.0
    assert c.last_name == "Lee" and c.first_name is None


AWKWARD = ["'", '"', "a,b", "line\nbreak", "back\\slash", ");", "NULL", "  padded  ", "", None, "O''Neil", "--x"]

TEACHER_DDL = ("id string, legacy_id string, first_name string, last_name string, full_name string, "
               "department string, avg_rating double, num_ratings int, avg_difficulty double, "
               "would_take_again_percent double")


def _awkward_rows(spark):
    rows = [(f"id{i}", str(i), v, v, v, v, 1.0 / (i + 1), i, None if i % 2 else 0.5, -1.0)
            for i, v in enumerate(AWKWARD)]
    return spark.createDataFrame(rows, TEACHER_DDL)


def test_insert_dump_round_trip(spark, scratch):
    df = _awkward_rows(spark)
    write_insert_dump(df, f"{scratch}/dump", "teachers_cleaned", batch_rows=5, primary_key="id")
    back = read_dump_files(spark, f"{scratch}/dump/{ROWS_DIR}", "teachers_cleaned", df.schema).select(*df.columns)
    assert sorted(back.collect()) == sorted(df.collect())
    assert glob.glob(f"{scratch}/dump/ddl/part-*")


def test_part_files_hold_a_bounded_number_of_statements(spark, scratch):
    df = _awkward_rows(spark).coalesce(1)
    write_insert_dump(df, f"{scratch}/dump", "teachers_cleaned", batch_rows=2, statements_per_file=2)
    parts = [p for p in glob.glob(f"{scratch}/dump/{ROWS_DIR}/part-*") if not p.endswith(".crc")]
    counts = [open(p).read().count("INSERT INTO") for p in parts]
    assert len(parts) == 3 and max(counts) <= 2 and sum(counts) == 6
    back = read_dump_files(spark, f"{scratch}/dump/{ROWS_DIR}", "teachers_cleaned", df.schema).select(*df.columns)
    assert sorted(back.collect()) == sorted(df.collect())


def test_statements_per_partition(spark):
    for n, want in [(0, 0), (500, 1), (501, 2)]:
        df = spark.range(n).select(F.col("id").cast("string").alias("id")).coalesce(1)
        assert insert_statements(df, "t", 500).count() == want


def test_csv_round_trip_keeps_quotes_newlines_and_spaces(spark, scratch):
    df = _awkward_rows(spark).select(
        F.col("id").alias("ID"), F.col("legacy_id").alias("LegacyID"), F.col("first_name").alias("FirstName"),
        F.col("last_name").alias("LastName"), F.col("department").alias("Department"),
        F.col("avg_rating").alias("AvgRating"), F.col("num_ratings").alias("NumRatings"),
        F.col("avg_difficulty").alias("AvgDifficulty"), F.col("would_take_again_percent").alias("WouldTakeAgainPercent"),
    )
    write_csv_table(df, f"{scratch}/csv", df.columns, quote_all=True)
    back = read_csv_table(spark, f"{scratch}/csv", schemas.TEACHER_CSV)
    # Null and empty text are written alike, so both read back as null.
    want = [tuple(None if v == "" else v for v in r) for r in df.collect()]
    assert sorted(back.collect(), key=str) == sorted(want, key=str)


def _lines(folder):
    return [line for path in sorted(glob.glob(f"{folder}/part-*")) for line in open(path, encoding="utf-8").read().splitlines()]


def test_course_lines(spark, scratch):
    """A made-up course with a comma, a quote, two general-education codes and empty fields."""
    row = ("004289", "200", 'COMP SCI "A"', "COMPUTER SCIENCES, 200", 3, None, ["COM B", "QR-A"], None, True, False, None, False, False, True, "I")
    kinds = {"minimum_credits": "int", "maximum_credits": "int", "general_education": "array<string>"} | dict.fromkeys(COURSE_LAYOUT[8:14], "boolean")
    table = spark.createDataFrame([row], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in COURSE_LAYOUT)).coalesce(1)
    write_csv_table(table.select(*reversed(table.columns)), f"{scratch}/courses", COURSE_LAYOUT)
    assert _lines(f"{scratch}/courses") == [
        "course_id,subject_code,course_designation,full_course_designation,minimum_credits,maximum_credits,general_education,"
        "ethnic_studies,social_science,humanities,biological_science,physical_science,natural_science,literature,level",
        '004289,200,"COMP SCI ""A""","COMPUTER SCIENCES, 200",3,,"COM B,QR-A",,true,false,,false,false,true,I']


def test_section_lines(spark, scratch):
    """Made-up sections: two instructors, padding that must stay, and a section with hardly any values."""
    rows = [("12", "004289", "200", "101A", "Ann Lee,Bo Kim", "OPEN", 0, 5, 30, 30, " Classroom ", False), ("13", None, "200", "", None, "CLOSED", *[None] * 6)]
    kinds = dict.fromkeys(SECTION_LAYOUT[6:10], "int") | {"is_asynchronous": "boolean"}
    table = spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in SECTION_LAYOUT)).coalesce(1)
    write_csv_table(table, f"{scratch}/sections", SECTION_LAYOUT)
    assert _lines(f"{scratch}/sections") == [
        "section_id,course_id,subject_code,catalog_number,instructors,status,available_seats,waitlist_total,capacity,enrolled,"
        "instruction_mode,is_asynchronous",
        '12,004289,200,101A,"Ann Lee,Bo Kim",OPEN,0,5,30,30, Classroom ,false', "13,,200,,,CLOSED,,,,,,"]
