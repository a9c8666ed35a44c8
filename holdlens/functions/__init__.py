"""Column expressions shared by the jobs."""

from holdlens.functions.columns import (
    TIME_FORMAT,
    TIME_TEXT_PATTERN,
    at_time_of_day,
    day_start,
    invalid_time_reason,
    parse_time,
    safe_ratio,
    signed_volume,
)

__all__ = [
    "TIME_FORMAT",
    "TIME_TEXT_PATTERN",
    "at_time_of_day",
    "day_start",
    "invalid_time_reason",
    "parse_time",
    "safe_ratio",
    "signed_volume",
]
