"""Loading rows of SQL ``INSERT ... VALUES`` dump files without running any statement.

Each file is one row of text. Statements, tuples and literals are cut out with
possessive Java regexes (iterative in the JVM regex engine, so long files do not
exhaust the stack). Quoted literals use '' for a quote and may hold commas, double
quotes, ``);`` and newlines; backslashes are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courselake import schemas

# A quoted SQL literal, with '' standing for one quote.
QUOTED = r"'(?:[^']|'')*+'"
# One statement: literals, line comments and other text up to an unquoted semicolon.
STATEMENT = rf"(?:{QUOTED}|--[^\n]*+|[^';-]++|-)++;?"
# One parenthesized value tuple.
TUPLE = rf"\((?:{QUOTED}|[^'()]++)*+\)"
# One value inside a tuple: a quoted literal or a bare token such as 4.5, NULL or NaN.
VALUE = rf"{QUOTED}|[^,'\s()]++"


def _insert_head(table: str) -> str:
    return rf"(?is)^\s*(?:--[^\n]*+\s*)*+INSERT\s+INTO\s+[`\"]?{table}[`\"]?\s*\("


def _decode(value: Column) -> Column:
    """Literal text to its value: quoted text unescaped, bare NULL/NaN to null."""
    quoted = value.startswith("'")
    text = F.replace(F.substring(value, F.lit(2), F.length(value) - 2), F.lit("''"), F.lit("'"))
    bare_null = F.upper(value).isin("NULL", "NAN")
    return F.when(quoted, text).when(bare_null, F.lit(None)).otherwise(value)


def _typed(text: Column, dtype) -> Column:
    name = dtype.simpleString()
    if name == "string":
        return text
    if name in ("double", "float"):
        number = text.try_cast("double")
        return F.when(F.isnan(number), F.lit(None).cast("double")).otherwise(number).cast(name)
    if name in ("int", "bigint", "smallint", "tinyint"):
        whole = text.try_cast(name)
        via_double = text.try_cast("double")
        return F.coalesce(
            whole,
            F.when(via_double == F.floor(via_double), via_double.try_cast(name)),
        )
    if name == "boolean":
        return F.when(F.lower(text).isin("true", "1"), F.lit(True)).when(
            F.lower(text).isin("false", "0"), F.lit(False)
        )
    return text.try_cast(name)


def insert_rows(dumps: DataFrame, table: str, schema: StructType,
                text_col: str = "text", file_col: str = "file_name") -> DataFrame:
    """Rows of every ``INSERT INTO <table> (columns) VALUES ...`` statement of each file.

    Other statements are ignored. A trailing comma in the column list is accepted.
    Values are mapped to ``schema`` by the statement's column list; a column the
    statement lacks is null. Output: file, statement (0-based among the file's
    inserts), row_in_statement (0-based), then the schema's columns.
    """
    head = _insert_head(table)
    statements = dumps.select(
        F.col(file_col).alias("file_name"),
        F.posexplode(
            F.filter(F.regexp_extract_all(F.col(text_col), F.lit(STATEMENT), 0), lambda s: s.rlike(head))
        ).alias("statement", "stmt"),
    )
    parts = statements.select(
        "file_name",
        "statement",
        F.regexp_extract("stmt", head + r"([^)]*)\)", 1).alias("column_list"),
        F.regexp_extract("stmt", head + r"[^)]*\)\s*VALUES\s*+(.*)$", 1).alias("values_text"),
    )
    columns = F.filter(
        F.transform(F.split("column_list", ","), lambda c: F.lower(F.trim(F.regexp_replace(c, r"[`\"\s]", "")))),
        lambda c: c != "",
    )
    tuples = parts.select(
        "file_name",
        "statement",
        columns.alias("columns"),
        F.posexplode(F.regexp_extract_all("values_text", F.lit(TUPLE), 0)).alias("row_in_statement", "tuple"),
    )
    values = F.transform(
        F.regexp_extract_all(F.expr("substring(tuple, 2, length(tuple) - 2)"), F.lit(VALUE), 0), _decode
    )
    entries = F.filter(
        F.arrays_zip(F.col("columns").alias("k"), values.alias("v")), lambda e: e.getField("k").isNotNull()
    )
    mapped = tuples.select(
        "file_name",
        F.col("statement").cast("int"),
        F.col("row_in_statement").cast("int"),
        F.map_from_entries(entries).alias("m"),
    )
    return mapped.select(
        "file_name",
        "statement",
        "row_in_statement",
        *[_typed(F.col("m").getItem(f.name.lower()), f.dataType).alias(f.name) for f in schema.fields],
    )


def dump_rows(insert_dumps: DataFrame) -> DataFrame:
    """Teacher rows of the landed SQL dump files, typed."""
    return insert_rows(insert_dumps, "teachers", schemas.DUMP_TEACHER)


def read_dump_files(spark, path: str, table: str, schema: StructType) -> DataFrame:
    """Read dump files below ``path`` (one text row per file) and load ``table``'s rows.

    Files are read whole, because quoted values may contain newlines; many part
    files are read in parallel.
    """
    texts = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("text"), F.input_file_name().alias("file_name")
    )
    return insert_rows(texts, table, schema)
