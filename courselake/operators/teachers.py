"""Teacher profiles: flattening, name cleaning, departments and the sample reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.names import clean_name, full_name, name_variants
from courselake.session import materialize

PROFILE_COLUMNS = [
    "id", "legacy_id", "first_name", "last_name", "department",
    "avg_rating", "num_ratings", "avg_difficulty", "would_take_again_percent",
]

CLEANED_COLUMNS = [
    "id", "legacy_id", "first_name", "last_name", "full_name", "department",
    "avg_rating", "num_ratings", "avg_difficulty", "would_take_again_percent",
]


def flatten_teachers(edges: DataFrame) -> DataFrame:
    """One profile per teacher id: the first edge by (page_id, position), as given."""
    first = edges.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min(F.struct("page_id", "position", *PROFILE_COLUMNS[1:])).alias("f")
    )
    return first.select("id", *[F.col(f"f.{c}").alias(c) for c in PROFILE_COLUMNS[1:]])


def clean_teachers(teachers: DataFrame) -> DataFrame:
    """Cleaned first and last names and the full name built from them."""
    first = clean_name(F.col("first_name"))
    last = clean_name(F.col("last_name"))
    cleaned = teachers.withColumn("first_name", first).withColumn("last_name", last)
    return cleaned.withColumn("full_name", full_name(F.col("first_name"), F.col("last_name"))).select(
        *CLEANED_COLUMNS
    )


def teacher_name_variants(cleaned: DataFrame) -> DataFrame:
    """One row per teacher and distinct name variant, numbered in variant order."""
    return cleaned.select("id", F.posexplode(name_variants(F.col("full_name"))).alias("variant_position", "variant")).select(
        "id", F.col("variant_position").cast("int"), "variant"
    )


def processed_teachers(cleaned: DataFrame, departments: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per cleaned teacher with its canonical department, name variants and best match."""
    variants = F.coalesce(name_variants(F.col("full_name")), F.array().cast("array<string>"))
    return cleaned.join(departments.select("id", "canonical", "codes"), "id", "left").join(
        matches.select("id", "best_course_match", "match_score"), "id", "left").select(
        "id", F.col("first_name").alias("standardized_first_name"), F.col("last_name").alias("standardized_last_name"),
        F.col("canonical").alias("standardized_department"), F.col("codes").alias("department_codes"),
        variants.alias("name_variations"), "best_course_match", F.col("match_score").alias("confidence_score"),
        "avg_rating", "num_ratings", "avg_difficulty", "would_take_again_percent")


def _normalize_department(c):
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def standardize_departments(teachers: DataFrame, aliases: DataFrame, max_alias_rows: int = 100_000) -> DataFrame:
    """Canonical department and codes of each teacher through the alias table.

    Matching ignores case and extra white space. Unknown departments pass through
    with no codes; when several aliases match, the lowest alias wins. The alias
    table is broadcast only after its row count is checked against ``max_alias_rows``.
    """
    lookup = aliases.select(
        _normalize_department(F.col("alias")).alias("norm"), F.struct("alias", "department", "codes").alias("a")
    ).groupBy("norm").agg(F.min("a").alias("a"))
    if lookup.count() <= max_alias_rows:
        lookup = F.broadcast(lookup)
    keyed = teachers.select("id", "department", _normalize_department(F.col("department")).alias("norm"))
    joined = keyed.join(lookup, "norm", "left")
    return joined.select(
        "id",
        "department",
        F.coalesce(F.col("a.department"), F.col("department")).alias("canonical"),
        F.coalesce(F.col("a.codes"), F.array().cast("array<string>")).alias("codes"),
    )


def teachers_by_prefix(teachers: DataFrame, prefix: str = "Ka") -> DataFrame:
    """Teachers whose last name starts with ``prefix``, ignoring case, without trimming."""
    return teachers.where(F.lower("last_name").startswith(prefix.lower())).select("id", "first_name", "last_name")


def popular_top_teachers(teachers: DataFrame, min_count: int = 50, min_rating: float = 4.0) -> DataFrame:
    """Teachers with more than ``min_count`` ratings and an average above ``min_rating``."""
    return teachers.where((F.col("num_ratings") > min_count) & (F.col("avg_rating") > min_rating)).select(
        "id", "first_name", "last_name", "avg_rating", "num_ratings"
    )


def top_rated_teachers(teachers: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Teachers rated above ``min_rating``, best first, ranked from 1.

    The rank is a global order, computed from a range-partitioned sort rather than
    a single-partition window: each row's rank is its partition's offset plus its
    position inside the partition.
    """
    chosen = teachers.where(F.col("avg_rating") > min_rating).select("id", "first_name", "last_name", "avg_rating")
    return global_rank(chosen, [F.desc("avg_rating"), F.asc("id")]).select(
        "rank", "id", "first_name", "last_name", "avg_rating"
    )


def global_rank(df: DataFrame, order: list) -> DataFrame:
    """Add a 1-based ``rank`` column for a total order without a one-task window.

    Rows are range-partitioned, sorted by ``order`` and written once with their place.
    Sizes and ranks both come from that copy: Spark may choose other ranges each time it
    evaluates a range partitioning.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(ordered.withColumn("_place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_place", 33)
    starts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    # One short row per partition.
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    starts = starts.select("_part", "_first", before.alias("_before"))
    ranked = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
    rank = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return ranked.withColumn("rank", rank.cast("int")).drop("_place", "_part", "_first", "_before")


def department_ratings(teachers: DataFrame) -> DataFrame:
    """Per department as written: teachers and unweighted mean rating, best first."""
    return (
        teachers.groupBy("department")
        .agg(F.count(F.lit(1)).alias("teachers"), F.avg("avg_rating").cast("double").alias("avg_rating"))
        .orderBy(F.desc("avg_rating"), F.asc_nulls_first("department"))
    )


def department_rating_quantiles(teachers: DataFrame, departments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of ratings per canonical department, rated teachers only.

    ``percentile_approx`` with ``accuracy`` 10,000 keeps the rank error near 1/10,000
    of the group, well inside 1%, using a mergeable sketch per task.
    """
    rated = teachers.where(F.col("num_ratings") > 0).select("id", "avg_rating").join(
        departments.select("id", "canonical"), "id"
    )
    q = F.percentile_approx("avg_rating", [0.25, 0.5, 0.75], accuracy)
    return rated.groupBy("canonical").agg(F.count(F.lit(1)).alias("rated"), q.alias("q")).select(
        "canonical", "rated",
        F.col("q")[0].cast("double").alias("p25"),
        F.col("q")[1].cast("double").alias("p50"),
        F.col("q")[2].cast("double").alias("p75"),
    )


def teachers_deduped(edges: DataFrame) -> DataFrame:
    """One row per teacher id from its latest landed copy, with the number of copies.

    Latest means the page with the latest fetch, then the highest page id, then the
    lowest position; expressed as one max over a struct (position negated).
    """
    fields = ["legacy_id", "first_name", "last_name", "department", "avg_rating", "num_ratings"]
    agg = edges.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(F.struct("fetched_at", "page_id", (-F.col("position")).alias("neg_pos"), *fields)).alias("l"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select("id", F.col("l.page_id").alias("page_id"), *[F.col(f"l.{c}").alias(c) for c in fields], "copies")


def teacher_snapshot_changes(dump_rows: DataFrame, dump_files: DataFrame, teachers: DataFrame,
                             rating_tolerance: float = 0.005) -> DataFrame:
    """Profiles added, removed or changed between the latest dump snapshot and the crawl.

    Old state per uid: the row from the file with the latest ``written_at`` (then the
    highest file name, statement and row). Changed means any of first name, last
    name, department or rating count differs (null equals null), or the average
    rating differs by more than ``rating_tolerance``.
    """
    written = dump_files.select("file_name", "written_at")
    old = dump_rows.join(written, "file_name").where(F.col("uid").isNotNull()).groupBy("uid").agg(
        F.max(F.struct("written_at", "file_name", "statement", "row_in_statement",
                       "first_name", "last_name", "department", "num_ratings", "avg_rating")).alias("o")
    )
    old = old.select("uid", *[F.col(f"o.{c}").alias(f"old_{c}") for c in
                              ["first_name", "last_name", "department", "num_ratings", "avg_rating"]],
                     F.lit(True).alias("in_old"))
    cur = teachers.select(F.col("id").alias("uid"), "first_name", "last_name", "department", "num_ratings",
                          "avg_rating", F.lit(True).alias("in_cur"))
    both = old.join(cur, "uid", "full_outer")
    differs = (
        ~F.col("first_name").eqNullSafe(F.col("old_first_name"))
        | ~F.col("last_name").eqNullSafe(F.col("old_last_name"))
        | ~F.col("department").eqNullSafe(F.col("old_department"))
        | ~F.col("num_ratings").eqNullSafe(F.col("old_num_ratings"))
        | F.when(F.col("avg_rating").isNull() & F.col("old_avg_rating").isNull(), F.lit(False))
        .when(F.col("avg_rating").isNull() | F.col("old_avg_rating").isNull(), F.lit(True))
        .otherwise(F.abs(F.col("avg_rating") - F.col("old_avg_rating")) > rating_tolerance)
    )
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_cur").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return both.select("uid", change.alias("change")).where(F.col("change").isNotNull())
