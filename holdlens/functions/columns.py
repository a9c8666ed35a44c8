"""Column expressions: time parsing, signed volumes, weights, time buckets.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted time text: 'yyyy-MM-dd HH:mm:ss', two-digit fields, one
# blank, no 'T', slashes, fraction or zone.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c) -> Column:
    """Parse strict 'yyyy-MM-dd HH:mm:ss' text; NULL for anything else.

    The text must have the exact shape and name a real time (no Feb 30 and
    no 24:00). The result is a TIMESTAMP with the same wall-clock value.
    """
    c = _col(c)
    # A cast reads text of this shape much faster than a format does. It also forgives a line break
    # at the end, which the pattern lets through, hence the length.
    return F.when(c.rlike(TIME_TEXT_PATTERN) & (F.length(c) == 19), c.try_cast("timestamp"))


def invalid_time_reason(c) -> Column:
    """Why a time text does not parse, or NULL when it does."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("ts is null"))
        .when(F.trim(c) == "", F.lit("ts is empty"))
        .when(~c.rlike(TIME_TEXT_PATTERN), F.lit("ts is not 'yyyy-MM-dd HH:mm:ss'"))
        .when(F.try_to_timestamp(c, F.lit(TIME_FORMAT)).isNull(), F.lit("ts names no real time"))
    )


def signed_volume(direction, volume) -> Column:
    """Signed movement of a trade: 'Long' is +volume, 'Short' is -volume.

    The match is exact and case-sensitive; any other direction, NULL
    included, moves nothing (0). A NULL volume with 'Long' or 'Short' stays
    NULL.
    """
    direction, volume = _col(direction), _col(volume)
    return (
        F.when(direction == "Long", volume)
        .when(direction == "Short", -volume)
        .otherwise(F.lit(0))
        .cast("int")
    )


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator, NULL when either is NULL or the denominator is 0."""
    return F.try_divide(_col(numerator), _col(denominator))


def day_start(ts) -> Column:
    """Midnight at the start of the day of ``ts``."""
    return F.date_trunc("day", _col(ts))


def at_time_of_day(day: str, time_of_day: str) -> Column:
    """The TIMESTAMP 'day time_of_day', e.g. ('2026-03-02', '09:30:00')."""
    return F.to_timestamp(F.lit(f"{day} {time_of_day}"), TIME_FORMAT)
