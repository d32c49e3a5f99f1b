"""Declared field rules for courses, sections and teachers; records are flagged, never dropped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _required(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c).cast("string") == "")


def _longer(c: str, n: int) -> Column:
    return F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))


# Rules per entity, in order: (violation code, failing condition).
COURSE_RULES = [
    ("course_id_required", lambda: _required("course_id")),
    ("subject_code_required", lambda: _required("subject_code")),
    ("title_required", lambda: _required("course_title")),
    ("title_max_200", lambda: _longer("course_title", 200)),
    ("description_max_2000", lambda: _longer("course_description", 2000)),
]
SECTION_RULES = [
    ("section_id_required", lambda: _required("section_id")),
    ("course_id_required", lambda: _required("course_id")),
    ("capacity_max_1000", lambda: F.coalesce(F.col("capacity") > 1000, F.lit(False))),
]
TEACHER_RULES = [
    ("first_name_required", lambda: _required("first_name")),
    ("last_name_required", lambda: _required("last_name")),
    ("first_name_max_100", lambda: _longer("first_name", 100)),
    ("last_name_max_100", lambda: _longer("last_name", 100)),
]


def violations(rules) -> Column:
    """Array of the codes of the failing rules, in rule order."""
    return F.array_compact(F.array(*[F.when(cond(), F.lit(code)) for code, cond in rules]))


def _flag(df: DataFrame, entity: str, key: Column, rules) -> DataFrame:
    return df.select(
        F.lit(entity).alias("entity"), key.alias("record_key"), violations(rules).alias("violations")
    ).where(F.size("violations") > 0)


def record_violations(courses: DataFrame, sections: DataFrame, teachers: DataFrame) -> DataFrame:
    """Every course, section and cleaned teacher that fails a rule, with its violations."""
    def key(*cols: str) -> Column:
        return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])

    parts = [
        _flag(courses, "course", key("term", "course_id"), COURSE_RULES),
        _flag(sections, "section", key("term", "subject_code", "course_id", "position"), SECTION_RULES),
        _flag(teachers, "teacher", F.col("id"), TEACHER_RULES),
    ]
    return reduce(DataFrame.unionByName, parts)
