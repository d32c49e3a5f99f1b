"""CSV export in the catalog and teacher layouts.

Null and empty text are both written as nothing, quotes are doubled, arrays are
joined by a bare comma, and values keep their leading and trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

COURSE_LAYOUT = [
    "course_id", "subject_code", "course_designation", "full_course_designation", "minimum_credits",
    "maximum_credits", "general_education", "ethnic_studies", "social_science", "humanities",
    "biological_science", "physical_science", "natural_science", "literature", "level",
]
SECTION_LAYOUT = [
    "section_id", "course_id", "subject_code", "catalog_number", "instructors", "status", "available_seats",
    "waitlist_total", "capacity", "enrolled", "instruction_mode", "is_asynchronous",
]
TEACHER_LAYOUT = [
    ("ID", "id"), ("LegacyID", "legacy_id"), ("FirstName", "first_name"), ("LastName", "last_name"),
    ("Department", "department"), ("AvgRating", "avg_rating"), ("NumRatings", "num_ratings"),
    ("AvgDifficulty", "avg_difficulty"), ("WouldTakeAgainPercent", "would_take_again_percent"),
]

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _flat(df: DataFrame, columns: list) -> DataFrame:
    cols = []
    for item in columns:
        header, source = item if isinstance(item, tuple) else (item, item)
        dtype = df.schema[source].dataType
        c = F.col(source)
        if isinstance(dtype, ArrayType):
            c = F.array_join(c, ",")
        cols.append(c.cast("string").alias(header))
    return df.select(*cols)


def write_csv_table(df: DataFrame, path: str, columns: list, quote_all: bool = False, mode: str = "overwrite") -> None:
    """Write ``columns`` of ``df`` (names or (header, column) pairs) as CSV part files."""
    options = dict(CSV_OPTIONS, quoteAll="true" if quote_all else "false")
    _flat(df, columns).write.mode(mode).options(**options).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV part files written in these layouts, with a declared schema.

    Quoted values may span lines, so files are parsed as multi-line records.
    """
    return spark.read.options(**CSV_OPTIONS, multiLine="true").schema(schema).csv(path)
