"""SQL dump export: DDL and indexes in a file of their own, rows as multi-row INSERTs.

Row literals are built by native expressions; a light per-partition step only
joins consecutive literals into statements of at most ``batch_rows`` rows, so
part files are bounded and self-contained and nothing passes through one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from courselake.functions.shipping import ship_by_value

ship_by_value(__name__)

ROWS_DIR = "rows"
DDL_DIR = "ddl"


def sql_literal(c: Column, dtype) -> Column:
    """The SQL literal of a value: quoted text with '' for a quote, bare numbers, NULL."""
    if isinstance(dtype, StringType):
        text = F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("''")), F.lit("'"))
    elif isinstance(dtype, BooleanType):
        text = F.when(c, F.lit("'true'")).otherwise(F.lit("'false'"))
    elif isinstance(dtype, (DoubleType, FloatType)):
        text = F.when(F.isnan(c), F.lit(None)).otherwise(c.cast("string"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("NULL"))


def _sql_type(dtype) -> str:
    if isinstance(dtype, StringType):
        return "TEXT"
    if isinstance(dtype, IntegerType):
        return "INT"
    if isinstance(dtype, LongType):
        return "BIGINT"
    if isinstance(dtype, (DoubleType, FloatType)):
        return "DOUBLE"
    if isinstance(dtype, DecimalType):
        return f"DECIMAL({dtype.precision},{dtype.scale})"
    if isinstance(dtype, BooleanType):
        return "VARCHAR(5)"
    return "TEXT"


def create_table_sql(table: str, schema: StructType, primary_key: str | None = None,
                     indexes: list[str] | tuple = ()) -> str:
    """DROP, CREATE TABLE and CREATE INDEX statements for ``schema``."""
    cols = [f"  {f.name} {_sql_type(f.dataType)}{' PRIMARY KEY' if f.name == primary_key else ''}"
            for f in schema.fields]
    lines = [f"DROP TABLE IF EXISTS {table};", f"CREATE TABLE {table} (", ",\n".join(cols), ");"]
    lines += [f"CREATE INDEX idx_{table}_{c} ON {table}({c});" for c in indexes]
    return "\n".join(lines) + "\n"


def _statements(prefix: str, batch_rows: int):
    def chunk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[str] = []
        for batch in batches:
            pending.extend(batch["t"].tolist())
            full = len(pending) - len(pending) % batch_rows
            if full:
                out = [prefix + ",\n".join(pending[i:i + batch_rows]) + ";"
                       for i in range(0, full, batch_rows)]
                pending = pending[full:]
                yield pd.DataFrame({"value": out})
        if pending:
            out = [prefix + ",\n".join(pending[i:i + batch_rows]) + ";" for i in range(0, len(pending), batch_rows)]
            yield pd.DataFrame({"value": out})

    return chunk


def insert_statements(df: DataFrame, table: str, batch_rows: int = 500) -> DataFrame:
    """One row per INSERT statement of at most ``batch_rows`` value tuples."""
    if batch_rows < 1:
        raise ValueError("batch_rows must be positive")
    names = [f.name for f in df.schema.fields]
    tuple_text = F.concat(
        F.lit("("), F.concat_ws(", ", *[sql_literal(F.col(f.name), f.dataType) for f in df.schema.fields]), F.lit(")")
    )
    prefix = f"INSERT INTO {table} ({', '.join(names)}) VALUES\n"
    return df.select(tuple_text.alias("t")).mapInPandas(_statements(prefix, batch_rows), "value string")


def write_insert_dump(df: DataFrame, path: str, table: str, batch_rows: int = 500,
                      primary_key: str | None = None, indexes: list[str] | tuple = (),
                      statements_per_file: int = 200) -> None:
    """Write ``path/ddl`` (schema and indexes) and ``path/rows`` (INSERT part files).

    A part file holds at most ``statements_per_file`` statements, so however large
    the input partitions are, every file stays small enough to be read back whole.
    """
    spark = df.sparkSession
    ddl = create_table_sql(table, df.schema, primary_key, indexes)
    spark.createDataFrame([(ddl,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/{DDL_DIR}")
    statements = insert_statements(df, table, batch_rows)
    statements.write.mode("overwrite").option("maxRecordsPerFile", statements_per_file).text(f"{path}/{ROWS_DIR}")
