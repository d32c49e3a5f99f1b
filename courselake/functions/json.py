"""Validity tests for JSON text, as native expressions.

``from_json`` alone cannot tell a malformed body from a valid one of another shape
(it wraps a lone object into a one-element array), so shape is checked separately.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json(body: Column | str) -> Column:
    """True for text that is one complete JSON value with nothing after it; repeated keys are no fault.

    Spark's JSON functions stop after the first value. Put into an array before another
    element, the text only gives an array of two if it is exactly one value.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), _col(body), F.lit(",0]"))) == 2, F.lit(False))


def _opens_with(body: Column | str, sign: str) -> Column:
    return F.startswith(F.ltrim(F.substring(_col(body), 1, 1_000), F.lit(" \t\r\n")), F.lit(sign))


def is_json_array(body: Column | str) -> Column:
    """True when the text is a complete JSON array; false for null, truncated or other JSON."""
    return _opens_with(body, "[") & is_json(body)


def is_json_object(body: Column | str) -> Column:
    """True when the text is a complete JSON object."""
    return _opens_with(body, "{") & is_json(body)


def member_is_array(body: Column | str, path: str) -> Column:
    """True when the member at JSON ``path`` (e.g. ``$.results``) is an array, not text that looks like one."""
    return _member_array(body, path).isNotNull()


def member_array_length(body: Column | str, path: str) -> Column:
    """Number of elements of the array at ``path``; null when absent or not an array."""
    return F.array_size(_member_array(body, path))


def _member_array(body: Column | str, path: str) -> Column:
    """The array at ``path``, its elements as text; null for any other type."""
    names = path.removeprefix("$.").split(".")
    schema = "array<string>"
    for name in reversed(names):
        schema = f"struct<{name}: {schema}>"
    member = F.from_json(_col(body), schema)
    for name in names:
        member = member.getField(name)
    return member
