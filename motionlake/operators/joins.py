"""Joins of large per-sample frames to small per-subject tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlake.constants import MAX_BROADCAST_ROWS
from motionlake.session import checkpoint_dir


def computed_once(small: DataFrame) -> DataFrame:
    """Compute a small table now and keep it in the shared checkpoint folder.

    A cached plan would be matched by its path when files have changed since; this one is not.
    """
    checkpoint_dir(small.sparkSession)
    return small.checkpoint()


def join_per_key(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner",
                 max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to a per-subject table, broadcasting it only when its size is checked.

    The small side (recording bounds, session extents: a few rows per subject)
    is computed once and counted. Up to ``max_rows`` it is broadcast, so the big side
    is never shuffled by subject, which would put a long recording into one
    task. Beyond that, a shuffle join is used and adaptive execution splits
    skewed partitions.
    """
    small = computed_once(small)
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
