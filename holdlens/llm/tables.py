"""Tables that a job writes for itself below the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdlens.session import run_dir

SKETCH_WORDS = 1 << 20


class Scratch:
    """One run's own folder; tables written there survive a lost executor.

    A written table also cuts the lineage, so later steps neither repeat the
    work before it nor depend on the memory of the executor that did it.
    """

    def __init__(self, spark, name: str):
        self.spark = spark
        self.folder = run_dir(spark, name)

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the table ``name`` and return it as read back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

def probably_in(ids: DataFrame, column: Column) -> Column:
    """Whether ``column`` may be among the longs of the one column of ``ids``.

    False is certain. The test uses a bitmap of 8 MB whatever the number of
    ids, so it can be sent to all tasks and spares them shuffling rows that a
    join would drop. The more ids there are, the less it spares.
    """
    spark, (name,) = ids.sparkSession, ids.columns
    place = F.pmod(F.xxhash64(name), F.lit(64 * SKETCH_WORDS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(`{name}`), 64) as int))")
    words = ids.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bitmap = np.zeros(SKETCH_WORDS, np.uint64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    shared = spark.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def test(places: pd.Series) -> pd.Series:
        at = places.to_numpy(np.uint64)
        return pd.Series(shared.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) == 1)

    return test(F.pmod(F.xxhash64(column), F.lit(64 * SKETCH_WORDS)))


def gathered(rows: DataFrame) -> list[np.ndarray]:
    """The long and double columns of ``rows``, sent to the driver as bytes and not row by row."""
    kinds = {name: np.int64 if kind == "bigint" else np.float64 for name, kind in rows.dtypes}

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({name: [batch[name].to_numpy(kind).tobytes()] for name, kind in kinds.items()})

    parts = rows.mapInPandas(packed, ", ".join(f"{name} binary" for name in kinds)).collect()
    return [np.frombuffer(b"".join(part[name] for part in parts), kind) for name, kind in kinds.items()]
