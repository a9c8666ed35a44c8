"""Small hand-made input tables, written as Parquet with the raw schemas.

They are small worked examples of the reports, not real accounts or trades.
"""

from __future__ import annotations

import os

from holdlens.sources import schemas

# One account on one day: four holdings, one of volume zero, one closing
# quote each. Worked by hand: market value 13900, top-2 weight 12400/13900.
DAILY_HOLDINGS = [
    (1, "000001.SZE", "Long", 1000, "2025-05-09"),
    (1, "000002.SZE", "Long", 300, "2025-05-09"),
    (1, "000003.SZE", "Long", 0, "2025-05-09"),
    (1, "000004.SZE", "Long", 400, "2025-05-09"),
]
DAILY_QUOTES = [
    ("000001.SZE", 10.0, "2025-05-09 15:00:00", "2025-05-09", 7),
    ("000002.SZE", 5.0, "2025-05-09 15:00:00", "2025-05-09", 8),
    ("000003.SZE", 2.0, "2025-05-09 15:00:00", "2025-05-09", 9),
    ("000004.SZE", 6.0, "2025-05-09 15:00:00", "2025-05-09", 10),
]

# The same account intraday: three opening positions, six fills (two of one
# order), a quote at each fill and the four closing quotes.
INTRADAY_OPENING = [
    (1, "000001.SZE", "Long", 1000),
    (1, "000002.SZE", "Long", 500),
    (1, "000003.SZE", "Long", 200),
]
INTRADAY_TRADES = [
    (1, "O0001", "000001.SZE", "Short", "Close", 10.0, 300, "2025-05-09 10:00:00"),
    (1, "O0001", "000001.SZE", "Short", "Close", 10.5, 200, "2025-05-09 10:01:00"),
    (1, "O0002", "000001.SZE", "Long", "Open", 11.0, 500, "2025-05-09 10:02:00"),
    (1, "O0003", "000002.SZE", "Short", "Close", 5.0, 200, "2025-05-09 11:00:00"),
    (1, "O0004", "000003.SZE", "Short", "Close", 2.0, 200, "2025-05-09 11:05:00"),
    (1, "O0005", "000004.SZE", "Long", "Open", 6.0, 400, "2025-05-09 11:05:00"),
]
INTRADAY_QUOTES = [
    ("000001.SZE", 10.0, "2025-05-09 10:00:00", "2025-05-09", 1),
    ("000001.SZE", 10.5, "2025-05-09 10:01:00", "2025-05-09", 2),
    ("000001.SZE", 11.0, "2025-05-09 10:02:00", "2025-05-09", 3),
    ("000002.SZE", 5.0, "2025-05-09 11:00:00", "2025-05-09", 4),
    ("000003.SZE", 2.0, "2025-05-09 11:05:00", "2025-05-09", 5),
    ("000004.SZE", 6.0, "2025-05-09 11:05:00", "2025-05-09", 6),
] + DAILY_QUOTES


def write_tables(spark, folder: str, **rows) -> str:
    """Write each named raw table to ``folder/<name>.parquet``; return folder."""
    for name in schemas.RAW:
        data = rows.get(name, [])
        spark.createDataFrame(data, schemas.RAW[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def write_split(spark, source_dir: str, folder: str, name: str, parts: int) -> None:
    """Copy table ``name`` as ``parts`` files, in table order, for stream tests."""
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    out = os.path.join(folder, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(out, f"part-{i:04d}.parquet"))
