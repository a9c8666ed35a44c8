"""Top-N per group by ``row_number``.

Filtering directly on ``row_number() <= n`` lets Catalyst plan a partial
``WindowGroupLimit`` before the shuffle, so at most ``n`` rows per group
leave each map task even when one group (a very large account) is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_order(value: str, tie: str) -> list[Column]:
    """Largest value first, NULL values last, ties by ``tie`` ascending."""
    return [F.col(value).desc_nulls_last(), F.col(tie).asc_nulls_last()]


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tie: str,
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Rows ranked 1..n within ``keys`` by ``value`` descending.

    Ties never add rows; a group with fewer rows returns all it has.
    """
    w = Window.partitionBy(*keys).orderBy(*value_order(value, tie))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
