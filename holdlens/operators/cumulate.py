"""Cumulating minute snapshots and their compact forms.

A position's per-minute snapshot is a step function of time: it only changes
when the position changes. The operators here keep it as *segments*
(``first_minute``, ``last_minute``, value) and expand to one row per minute
only where a result is needed minute by minute. A cumulating window (step 1
minute, size 1 day) is exactly such a segment per change, cut at midnight.

Frames go one step further for per-account results: within one report
window the set of an account's snapshot values only changes at a few
minutes (segment starts and ends). Each stretch between two such minutes is
a *frame*; ranking and summing once per frame and weighting by the frame's
length in minutes gives the same per-minute and per-window results as
expanding every position to every minute, with far fewer rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def interval_minutes(n: int) -> Column:
    """A literal day-time interval of ``n`` minutes."""
    return F.expr(f"INTERVAL {int(n)} MINUTES")


def one_minute() -> Column:
    return interval_minutes(1)


def day_segments(
    changes: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    carry_non_null: bool = True,
) -> DataFrame:
    """Per key and day, the minutes each change governs in a cumulating window.

    For each day d with a change of the key, the snapshot at whole minute T
    (first change of d < T <= d+1 00:00) is the value of the latest change
    in [d 00:00, T). A change at t governs T in (t, next change] (or up to the
    next midnight for the day's last change). With ``carry_non_null`` the
    value is the latest non-NULL one so far that day.

    Returns keys, ``day``, ``first_minute``, ``last_minute`` (both whole
    minutes T, inclusive) and ``value``; empty stretches are dropped.
    """
    keys = list(keys)
    day = F.date_trunc("day", F.col(time))
    w = Window.partitionBy(*keys, "day").orderBy(time)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = F.last(value, ignorenulls=True).over(running) if carry_non_null else F.col(value)
    seg = (
        changes.withColumn("day", day)
        .withColumn("value", carried)
        .withColumn("next_time", F.lead(time).over(w))
        .select(
            *keys,
            "day",
            (F.date_trunc("minute", F.col(time)) + one_minute()).alias("first_minute"),
            F.coalesce(
                F.date_trunc("minute", F.col("next_time")), F.col("day") + F.expr("INTERVAL 1 DAY")
            ).alias("last_minute"),
            "value",
        )
    )
    return seg.where(F.col("first_minute") <= F.col("last_minute"))


def expand_minutes(df: DataFrame, first: str, last: str, out: str) -> DataFrame:
    """One row per whole minute in [first, last]; rows with first > last vanish."""
    return (
        df.where(F.col(first) <= F.col(last))
        .withColumn(out, F.explode(F.sequence(F.col(first), F.col(last), one_minute())))
        .drop(first, last)
    )


def window_pieces(
    segments: DataFrame,
    first: str,
    last: str,
    size_minutes: int,
    window_end: str = "window_end",
) -> DataFrame:
    """Cut segments of whole minutes at tumbling window borders.

    Windows of ``size_minutes`` are aligned to midnight and half open,
    [end - size, end). Each segment becomes one piece per window it
    touches, with ``first``/``last`` clipped to the window.
    """
    size = interval_minutes(size_minutes)
    micros = size_minutes * 60_000_000

    def window_start(c: Column) -> Column:
        start = F.date_trunc("day", c)
        k = F.floor((F.unix_micros(c) - F.unix_micros(start)) / F.lit(micros))
        return F.timestamp_micros(F.unix_micros(start) + k * F.lit(micros))

    starts = F.sequence(window_start(F.col(first)), window_start(F.col(last)), size)
    return (
        segments.withColumn("__w", F.explode(starts))
        .withColumn(window_end, F.col("__w") + size)
        .withColumn(first, F.greatest(F.col(first), F.col("__w")))
        .withColumn(last, F.least(F.col(last), F.col(window_end) - one_minute()))
        .drop("__w")
    )


def _bit(minute: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), minute)


def frames(
    pieces: DataFrame,
    group: Sequence[str],
    first: str,
    last: str,
    member: str,
    size_minutes: int,
    window_end: str = "window_end",
    part: str = "part",
    parts: int | Column = 4,
) -> DataFrame:
    """Split ``group`` (an account and one window) into frames.

    A frame starts at every piece start and after every piece end; within a
    frame the set of active pieces and their values is constant. Returns the
    pieces with ``first`` and ``last`` as minutes of their window and with
    ``borders``, a number in which a bit is set for each minute that starts a
    frame. :func:`frame_rows` makes a row of each frame that a piece overlaps.

    The pieces of a group are dealt to ``parts`` parts by ``member``, so that a
    very large account is spread over tasks. A window has at most 62 minutes. A piece that starts or ends inside
    the window also goes to the other parts, where it only sets a border: all
    parts then have the same frames, and their results can be added up.
    """
    if size_minutes > 62:
        raise ValueError("frames are made in windows of at most 62 minutes")
    parts = parts if isinstance(parts, Column) else F.lit(parts)
    own = F.pmod(F.hash(member), parts)
    opens = F.col(first) > F.col(window_end) - interval_minutes(size_minutes)
    closes = F.col(last) < F.col(window_end) - one_minute()
    dealt = pieces.withColumn("__own", own).withColumn(
        part, F.explode(F.when((parts > 1) & (opens | closes), F.sequence(F.lit(0), parts - 1)).otherwise(F.array("__own")))
    )
    # Borders are minutes of one window, each a bit of a number: nothing grows with the pieces of a group.
    start = F.unix_micros(F.col(window_end) - interval_minutes(size_minutes))
    minute = lambda c: ((F.unix_micros(c) - start) / F.lit(60_000_000)).cast("int")
    placed = dealt.withColumns({first: minute(F.col(first)), last: minute(F.col(last))})
    borders = F.bit_or(_bit(F.col(first)).bitwiseOR(_bit(F.col(last) + 1))).over(Window.partitionBy(*group, part))
    return placed.withColumn("borders", borders).where(F.col(part) == F.col("__own")).drop("__own")


def frame_rows(
    framed: DataFrame,
    first: str | Column,
    last: str | Column,
    start: Column,
    frame_start: str = "frame_start",
    frame_minutes: str = "frame_minutes",
) -> DataFrame:
    """A row per frame that starts in the minutes ``first`` to ``last``, for each row of :func:`frames`.

    ``start`` is the time of the window's minute 0 in microseconds,
    ``frame_minutes`` the frame's length.
    """
    begun = framed.withColumn("__f", F.explode(F.sequence(first, last))).where(
        F.call_function("shiftright", "borders", F.col("__f")).bitwiseAND(F.lit(1).cast("long")) == 1
    )
    # The frame lasts to the next border: the number of zeros below the lowest bit that follows.
    following = F.call_function("shiftright", "borders", F.col("__f") + 1)
    length = F.bit_count(following.bitwiseAND(-following) - 1) + 1
    return begun.withColumns(
        {frame_start: F.timestamp_micros(start + F.col("__f") * F.lit(60_000_000).cast("long")), frame_minutes: length.cast("long")}
    )
