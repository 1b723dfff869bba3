"""Helpers for tables of embedding vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete(column: str) -> Column:
    """True for vectors that have entries, all of them finite numbers."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(F.col(column).isNotNull() & (F.size(column) > 0) & finite, F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows; all have one length."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], kind: type = np.float64) -> np.ndarray:
    """The sum over all batches of ``rows`` of the array of this ``shape`` that ``part`` makes of a batch.

    Every task adds up its own batches, so a task hands on one array, and the
    driver gets one.
    """
    name = "long" if kind is np.int64 else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            if len(batch):
                total += part(batch)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int64()), pa.array(total.ravel()[place])], ["place", "total"])

    found = rows.mapInArrow(add, f"place long, total {name}").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    out = np.zeros(int(np.prod(shape)), kind)
    out[found.column("place").to_numpy()] = found.column("total").to_numpy()
    return out.reshape(shape)
