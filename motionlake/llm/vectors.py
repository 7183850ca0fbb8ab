"""Vectors packed into blocks, so that tasks compare them by matrix products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there and has only finite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & fine, F.lit(False))


def matrix(lists: pa.Array, kind: type) -> np.ndarray:
    """A list column as one row per vector; vectors of different lengths are an error."""
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    if len(lists) and (np.diff(lists.offsets.to_numpy()) * len(lists) != len(flat)).any():
        raise ValueError("all vectors must have the same length")
    return flat.reshape(len(lists), -1)


def blocks(vectors: DataFrame, rows: int, kind: str) -> DataFrame:
    """(block, ids, values, n): successive rows (vec_id, vector) packed into binary blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                packed = matrix(part.column("vector"), np.dtype(kind)).tobytes(), part.column("vec_id").to_numpy().astype("<i8").tobytes()
                yield pa.record_batch([pa.array([packed[1]]), pa.array([packed[0]]), pa.array([part.num_rows], pa.int32())], ["ids", "values", "n"])

    packed = vectors.select("vec_id", "vector").mapInArrow(run, "ids binary, values binary, n int")
    return packed.select(F.monotonically_increasing_id().alias("block"), "ids", "values", "n")


def unpack(row: dict, ids: str, values: str, kind: str) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(row[ids], "<i8")
    return found, np.frombuffer(row[values], kind).reshape(len(found), -1)
