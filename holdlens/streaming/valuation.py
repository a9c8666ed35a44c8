"""Position changes valued at the newest quote, as keyed state on the streams.

Instruments are dealt to a number of keys and each key works its rows out
together, as arrays: a backfill with many instruments costs no more per row
than one with few. Per instrument, Spark's state store holds the newest quote,
the volume of each account's position, and the quotes and movements that the
watermark hasn't passed yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

VALUATION = "account_id int, instrument_id string, change_ts timestamp, volume long, price double, value double"
MOVE = {"instrument_id": "object", "account_id": "int32", "at": "int64", "volume": "float64"}
QUOTE = {"instrument_id": "object", "at": "int64", "seq": "float64", "price": "float64"}
POSITION = {"instrument_id": "object", "account_id": "int32", "opened": "bool", "volume": "float64"}
EARLIEST = np.iinfo(np.int64).min


def utc(micros) -> pd.DatetimeIndex:
    """Times from microseconds since 1970; with their zone, so that no session zone shifts them."""
    return pd.to_datetime(np.asarray(micros, np.int64), unit="us", utc=True)


def packed(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_pandas()


def starts(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows begin to differ from the row before in any of ``columns``."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


class Rows:
    """A table that a key keeps in the state store as one value."""

    def __init__(self, handle: StatefulProcessorHandle, name: str, columns: dict[str, str]):
        self.state = handle.getValueState(name, "rows binary")
        self.columns = columns

    def read(self, *more: pd.DataFrame) -> pd.DataFrame:
        """The kept rows, followed by the rows of ``more``."""
        kept = [unpacked(self.state.get()[0])] if self.state.exists() else []
        tables = [t[list(self.columns)].astype(self.columns) for t in [*kept, *more] if len(t)]
        if not tables:
            return pd.DataFrame({name: pd.Series(dtype=kind) for name, kind in self.columns.items()})
        return pd.concat(tables, ignore_index=True) if len(tables) > 1 else tables[0].reset_index(drop=True)

    def keep(self, rows: pd.DataFrame) -> None:
        if len(rows):
            self.state.update((packed(rows),))
        elif self.state.exists():
            self.state.clear()


class ValueChanges(StatefulProcessor):
    """Emit every position change once, as soon as no earlier row can come.

    Input rows have ``instrument_id``, ``at`` (microseconds) and either
    ``account_id`` and ``volume`` (a signed movement) or ``seq`` and ``price``
    (a quote). Of quotes with one time, that with the greatest ``seq`` counts.
    Opening positions are the initial state. They count as bought at
    ``opening``, and earlier trades of the same position move to that time.
    """

    def __init__(self, opening: int):
        self.opening = opening

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.moves = Rows(handle, "moves", MOVE)
        self.quotes = Rows(handle, "quotes", QUOTE)
        self.positions = Rows(handle, "positions", POSITION)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        """Called once for each part of a key's opening positions."""
        if not len(initialState):
            return
        self.moves.keep(self.moves.read(initialState.assign(at=self.opening)))
        opened = self.positions.read(initialState.assign(opened=True, volume=np.nan))
        self.positions.keep(opened.drop_duplicates(["instrument_id", "account_id"]))
        self.handle.registerTimer(-(-self.opening // 1000))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        given = pd.concat(list(rows), ignore_index=True)
        given = given[given["instrument_id"].notna()]
        if len(given):
            moved = given["account_id"].notna()
            yield from self.advance([given[moved]], [given[~moved]], timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self.advance([], [], timerValues)

    def advance(self, moves: list[pd.DataFrame], quotes: list[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        """Apply what the watermark has passed: new rows and waiting ones."""
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        moves, quotes, positions = self.moves.read(*moves), self.quotes.read(*quotes), self.positions.read()
        early = np.flatnonzero(moves["at"] < self.opening)
        if len(early) and len(positions):
            position = ["instrument_id", "account_id"]
            opened = pd.MultiIndex.from_frame(positions.loc[positions["opened"], position])
            early = early[pd.MultiIndex.from_frame(moves.loc[early, position]).isin(opened)]
            moves.loc[early, "at"] = self.opening

        due, quoted = (moves["at"] <= passed).to_numpy(), (quotes["at"] <= passed).to_numpy()
        later = moves[~due]
        self.moves.keep(later)
        waiting = [int(rows["at"].min()) for rows in (later, quotes[~quoted]) if len(rows)]
        if waiting:
            self.handle.registerTimer(-(-min(waiting) // 1000))
        known = quotes[quoted]
        if due.any():
            valued, positions = self.valued(moves[due], known, positions)
            self.positions.keep(positions)
            yield valued
        if len(known):
            known = known.sort_values(["at", "seq", "price"], na_position="first").drop_duplicates("instrument_id", keep="last")
        self.quotes.keep(pd.concat([known, quotes[~quoted]]))

    @staticmethod
    def valued(moves: pd.DataFrame, quotes: pd.DataFrame, positions: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        """The changes that ``moves`` make with their prices, and the positions after them."""
        held = pd.concat([positions.assign(at=EARLIEST), moves.assign(opened=False)], ignore_index=True)
        codes, names = pd.factorize(pd.concat([held["instrument_id"], quotes["instrument_id"]], ignore_index=True))
        code, quote_code = codes[: len(held)], codes[len(held) :]
        account, at, volume = (held[c].to_numpy() for c in ("account_id", "at", "volume"))
        order = np.lexsort((at, account, code))
        code, account, at, volume = code[order], account[order], at[order], volume[order]

        # One change per position and time; a missing volume counts only where nothing else is known.
        first = starts(code, account, at)
        opened = np.maximum.reduceat(held["opened"].to_numpy()[order], starts(code, account))
        change = np.add.reduceat(np.nan_to_num(volume).astype(np.int64), first)
        known = np.add.reduceat((~np.isnan(volume)).astype(np.int64), first)
        code, account, at = code[first], account[first], at[first]
        begin = starts(code, account)
        length = np.diff(np.append(begin, len(code)))
        running, seen = np.cumsum(change), np.cumsum(known)
        running -= np.repeat(running[begin] - change[begin], length)
        seen -= np.repeat(seen[begin] - known[begin], length)
        last = begin + length - 1
        after = pd.DataFrame(
            {
                "instrument_id": names[code[last]],
                "account_id": account[last],
                "opened": opened,
                "volume": np.where(seen[last] > 0, running[last].astype(float), np.nan),
            }
        )

        new = at != EARLIEST
        code, account, at, running, seen = code[new], account[new], at[new], running[new], seen[new]
        price = np.full(len(at), np.nan)
        if len(quotes):
            quoted_at = quotes["at"].to_numpy()
            # A missing price comes before others of one time and seq.
            prices = quotes["price"].to_numpy()
            order = np.lexsort((np.nan_to_num(prices, nan=-np.inf), np.nan_to_num(quotes["seq"].to_numpy(), nan=-np.inf), quoted_at, quote_code))
            quote_code, quoted_at, prices = quote_code[order].astype(np.int64), quoted_at[order], prices[order]
            times = np.unique(quoted_at)
            width = len(times) + 1
            newest = np.searchsorted(
                quote_code * width + np.searchsorted(times, quoted_at, "right"),
                code * np.int64(width) + np.searchsorted(times, at, "right"), "right",
            ) - 1
            found = (newest >= 0) & (quote_code[newest] == code)
            price[found] = prices[newest[found]]
        volume = pd.array(running, "Int64")
        volume[seen == 0] = pd.NA
        return pd.DataFrame(
            {
                "account_id": account,
                "instrument_id": names[code],
                "change_ts": utc(at),
                "volume": volume,
                "price": price,
                "value": np.where(seen > 0, running * price, np.nan),
            }
        ), after

    def close(self) -> None:
        pass
