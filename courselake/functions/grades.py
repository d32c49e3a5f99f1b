"""Grade-histogram arithmetic: GPA, shares, upper median and the two-place rounding rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letter grades from lowest to highest, and the grade points of each letter.
GRADE_ORDER = ["F", "D", "C", "BC", "B", "AB", "A"]
GRADE_POINTS = {"A": 4.0, "AB": 3.5, "B": 3.0, "BC": 2.5, "C": 2.0, "D": 1.0, "F": 0.0}
# Suffixes used for the seven count columns, highest grade first.
LETTERS = ["a", "ab", "b", "bc", "c", "d", "f"]


def students(counts: dict[str, Column]) -> Column:
    """Sum of the seven counts; null when any count is null."""
    total = None
    for letter in LETTERS:
        total = counts[letter] if total is None else total + counts[letter]
    return total.cast("bigint")


def grade_points(counts: dict[str, Column]) -> Column:
    """Sum of grade points over all students; null when any count is null."""
    total = None
    for letter in LETTERS:
        term = counts[letter] * F.lit(GRADE_POINTS[letter.upper()])
        total = term if total is None else total + term
    return total


def gpa(counts: dict[str, Column]) -> Column:
    """Weighted mean grade; null when the total is 0 or a count is null."""
    n = students(counts)
    return F.when(n > 0, grade_points(counts) / n.cast("double"))


def shares(counts: dict[str, Column]) -> dict[str, Column]:
    """Each count over the total; all 0 when the total is 0; null when a count is null."""
    n = students(counts)
    return {
        letter: F.when(n == 0, F.lit(0.0)).otherwise(counts[letter].cast("double") / n.cast("double"))
        for letter in LETTERS
    }


def upper_median(counts: dict[str, Column]) -> Column:
    """First grade, from F up to A, whose running count exceeds floor(n / 2).

    Null counts count as 0; null when there are no students.
    """
    filled = {letter: F.coalesce(counts[letter], F.lit(0)).cast("bigint") for letter in LETTERS}
    n = None
    for letter in LETTERS:
        n = filled[letter] if n is None else n + filled[letter]
    half = F.floor(n / 2)
    expr = None
    running = None
    for grade in GRADE_ORDER:
        c = filled[grade.lower()]
        running = c if running is None else running + c
        expr = F.when(running > half, F.lit(grade)) if expr is None else expr.when(running > half, F.lit(grade))
    return F.when(n > 0, expr)


def round_half_up_binary(x: Column, precision: int, scale: int = 2) -> Column:
    """Round a double half up on its exact binary value, to a decimal.

    A double can sit exactly on a tie at the third place only when x * 8 is whole;
    that value is exact in decimal and a decimal cast rounds it half up. Any other
    value is rounded from its exact binary expansion by ``format_number``
    (so 3/40 = 0.07499999... gives 0.07).
    """
    dtype = f"decimal({precision},{scale})"
    scaled = x * F.lit(2 ** 3)
    exact_tie_possible = scaled == F.floor(scaled)
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast(dtype))
        .when(exact_tie_possible, x.cast(dtype))
        .otherwise(F.regexp_replace(F.format_number(x, scale), ",", "").cast(dtype))
    )


def counts_of(struct_col: Column) -> dict[str, Column]:
    """The seven counts of a histogram struct with fields aCount .. fCount."""
    return {letter: struct_col.getField(f"{letter}Count") for letter in LETTERS}


def counts_from_columns(prefix: str) -> dict[str, Column]:
    """The seven counts held in columns ``<prefix>a`` .. ``<prefix>f``."""
    return {letter: F.col(f"{prefix}{letter}") for letter in LETTERS}
