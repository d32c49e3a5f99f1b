"""Time-of-day display for meeting times held as milliseconds since midnight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def clock_label(ms: Column, offset_hours: int = -6) -> Column:
    """``h:mm AM/PM`` of ``(ms + offset) mod 24 h``; null for null or 0.

    The offset is a fixed shift with no daylight-saving rule, wrapping at midnight.
    """
    shifted = F.pmod(ms.cast("bigint") + F.lit(offset_hours * MS_PER_HOUR), F.lit(MS_PER_DAY))
    hour24 = F.floor(shifted / MS_PER_HOUR).cast("int")
    minute = F.floor(F.pmod(shifted, F.lit(MS_PER_HOUR)) / 60_000).cast("int")
    hour12 = F.when(F.pmod(hour24, F.lit(12)) == 0, F.lit(12)).otherwise(F.pmod(hour24, F.lit(12)))
    suffix = F.when(hour24 < 12, F.lit("AM")).otherwise(F.lit("PM"))
    label = F.format_string("%d:%02d %s", hour12, minute, suffix)
    return F.when(ms.isNotNull() & (ms != 0), label)


WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday"]
