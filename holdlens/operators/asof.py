"""As-of join: each left row takes the newest right row at or before it.

Spark has no as-of join in the DataFrame API. A range join would pair each
left row with every earlier right row, so this operator is a union plus a
running ``last`` instead, and it splits the time axis into buckets so that
no task has to hold a whole key (a widely quoted instrument) at once:

1. The newest right row of each ``(key, bucket)`` is a partial (map-side)
   aggregate. A running ``last`` over that small table finds, for each bucket
   that holds left rows, the newest right row before it: its carry-in.
2. Left rows, right rows and carry-ins are unioned. A window partitioned by
   ``(key, bucket)`` and ordered by time carries the newest right row forward
   (``last(..., ignorenulls)``). Every row is shuffled and sorted once.

Only buckets with very many left rows are split further, by a number that the
left rows bring along; each part gets its own copy of the bucket's right rows.

Ties on time go to the greater ``right_order`` values; with ``strict`` the
right time must be strictly before the left time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Left rows of one key and bucket that a task takes on before the bucket is split.
PART_ROWS = 250_000


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    right_cols: Sequence[str],
    right_order: Sequence[str] = (),
    strict: bool = False,
    bucket: str = "hour",
    spread: str | None = None,
    asked: DataFrame | None = None,
    part_rows: int = PART_ROWS,
    result: str = "asof",
) -> DataFrame:
    """Left join each ``left`` row to the newest matching ``right`` row.

    Returns every left row (duplicates kept) with one extra struct column
    ``result`` holding ``right_time`` and ``right_cols`` of the match, or
    NULL when no right row with the same ``by`` keys is at or before (before,
    with ``strict``) the left time. A matched right row's NULL values are
    kept: only the absence of a row gives a NULL struct.

    ``bucket`` is a ``date_trunc`` unit that bounds the rows of one key a
    window task sorts at once. ``spread`` names a column of ``left`` with whole
    numbers that shares a bucket of more than ``part_rows`` rows out among
    tasks; it doesn't affect the matches and isn't returned.

    The buckets of ``left`` are counted first. If ``left`` is costly to compute, give
    ``asked``: rows with the ``by`` keys and ``left_time`` of every left row. More do no harm.
    """
    by, right_order = list(by), list(right_order)
    keys = [*by, "__b"]
    order = [f"__o{i}" for i in range(len(right_order))]
    part = spread or "__part"
    kept = [c for c in left.columns if c not in (*by, left_time, spread)]
    payload = F.struct(right_time, *[c for c in right_cols if c != right_time])

    quoted = right.where(" AND ".join(f"`{c}` IS NOT NULL" for c in [*by, right_time])).select(
        *by,
        F.date_trunc(bucket, right_time).alias("__b"),
        F.col(right_time).alias("__t"),
        *[F.col(c).alias(o) for c, o in zip(right_order, order)],
        payload.alias("__r"),
    )
    asked = (left if asked is None else asked).groupBy(*by, F.date_trunc(bucket, left_time).alias("__b")).agg(
        F.count("*").alias("__n")
    )

    # Step 1: the newest right row before each bucket that holds left rows.
    newest = quoted.groupBy(*keys).agg(F.max(F.struct("__t", *order, "__r")).alias("__last"))
    earlier = Window.partitionBy(*by).orderBy("__b", "__n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A bucket's own newest row has the greater number, so that it comes behind the question.
    known = newest.withColumn("__n", F.lit(1)).unionByName(asked.select(*keys, F.lit(0).alias("__n")), allowMissingColumns=True)
    carried = known.withColumn("__c", F.last("__last", ignorenulls=True).over(earlier)).where("__n = 0 AND __c IS NOT NULL")

    # Step 2: the newest right row within the bucket, the carry-in being the first.
    rights = quoted.unionByName(carried.select(*keys, "__c.*"))
    lefts = left.select(
        *by, F.date_trunc(bucket, left_time).alias("__b"), F.col(left_time).alias("__t"), F.struct(F.lit(True).alias("__left"), *kept).alias("__l"),
        *([spread] if spread else []),
    )
    if spread:
        large = F.broadcast(asked.where(F.col("__n") > part_rows).select(*keys, F.ceil(F.col("__n") / part_rows).alias("__parts")))
        lefts = lefts.join(large, on=keys, how="left").withColumn(part, F.coalesce(F.pmod(spread, "__parts"), F.lit(0)).cast("int"))
        parts = F.sequence(F.lit(0), F.coalesce("__parts", F.lit(1)).cast("int") - 1)
        rights = rights.join(large, on=keys, how="left").withColumn(part, F.explode(parts))
        lefts, rights = lefts.drop("__parts"), rights.drop("__parts")
    else:
        lefts, rights = (rows.withColumn(part, F.lit(0)) for rows in (lefts, rights))
    # On equal time, right rows come first unless the match must be strictly earlier.
    rows = lefts.withColumn("__side", F.lit(0 if strict else 1)).unionByName(
        rights.withColumn("__side", F.lit(1 if strict else 0)), allowMissingColumns=True
    )
    running = Window.partitionBy(*by, part, "__b").orderBy("__t", "__side", *order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matched = rows.withColumn(result, F.last("__r", ignorenulls=True).over(running)).where("__l IS NOT NULL")
    column = {c: F.col(c) for c in by} | {left_time: F.col("__t").alias(left_time)} | {c: F.col(f"__l.{c}") for c in kept}
    return matched.select(*[column[c] for c in left.columns if c != spread], result)
