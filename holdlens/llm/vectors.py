"""Embedding columns as checked numpy matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows with an id and a vector free of null, NaN and infinite components.

    Returns ``id`` (long) and ``vector`` (array of double) alone, so further
    columns of the input can bear any name. Rows that repeat an id with the
    same vector are one row; an id with different vectors keeps the smallest.
    """
    rows = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def matrices(batch: pd.DataFrame):
    """(ids, matrix) for each vector length in a batch; lengths never mix."""
    sizes = batch["vector"].map(len).to_numpy()
    for size in np.unique(sizes):
        rows = batch[sizes == size]
        yield rows["id"].to_numpy(np.int64), np.stack(rows["vector"].to_numpy()).astype(np.float64)
