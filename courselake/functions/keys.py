"""Deterministic surrogate keys shaped like UUIDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(*parts: Column | str) -> Column:
    """A UUID-shaped key from the SHA-256 of the parts; equal parts give equal keys.

    The parts are serialized as a JSON array so that no separator can make two
    different part lists collide, and nulls stay distinct from empty text.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    digest = F.sha2(F.to_json(F.array(*[c.cast("string") for c in cols])), 256)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
