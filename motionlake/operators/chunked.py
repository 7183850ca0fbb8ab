"""Order-dependent operations split into chunks of a key.

A window ``partitionBy(key).orderBy(time)`` sends every row of a key to one
task, so one long recording would become one task. Here the rows of a key
are cut into chunks (ranges of the order column), windows run per
(key, chunk), and what a chunk needs from its neighbours is taken from a
small per-chunk summary: the last present value before the chunk and the
first present value after it. The summary has one row per chunk, so its own
window per key stays small even for a key that holds a third of all rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def chunk_carries(df: DataFrame, keys: Sequence[str], chunk: str,
                  last_of: Mapping[str, Column] | None = None,
                  first_of: Mapping[str, Column] | None = None) -> DataFrame:
    """Per (keys, chunk): values carried in from other chunks of the same key.

    ``last_of`` and ``first_of`` map names to struct columns whose first field
    is the order value and which are NULL where nothing is present. For each
    ``name`` in ``last_of`` the result has ``prev_<name>``, the latest present
    struct in any earlier chunk; for each in ``first_of`` it has ``next_<name>``,
    the earliest present struct in any later chunk. Chunks without rows are
    skipped naturally, since the summary only has chunks that hold rows.
    """
    last_of = dict(last_of or {})
    first_of = dict(first_of or {})
    aggs = [F.max(c).alias(f"l_{n}") for n, c in last_of.items()]
    aggs += [F.min(c).alias(f"f_{n}") for n, c in first_of.items()]
    summary = df.groupBy(*keys, chunk).agg(*aggs)
    w = Window.partitionBy(*keys).orderBy(chunk)
    cols = [F.col(k) for k in keys] + [F.col(chunk)]
    cols += [F.expr(f"lag(l_{n}, 1) IGNORE NULLS").over(w).alias(f"prev_{n}") for n in last_of]
    cols += [F.expr(f"lead(f_{n}, 1) IGNORE NULLS").over(w).alias(f"next_{n}") for n in first_of]
    return summary.select(*cols)


def present(order: Column, value: Column, name: str = "v") -> Column:
    """Struct (order, value) where the value is not NULL, else NULL."""
    return F.when(value.isNotNull(), F.struct(order.alias("t"), value.alias(name)))


def time_chunk(ts: Column, chunk_us: int) -> Column:
    """Chunk number of a TIMESTAMP: whole ``chunk_us`` spans since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(int(chunk_us))).cast("long")


def neighbour_across_chunks(df: DataFrame, keys: Sequence[str], order: str, value: Column,
                            chunk_us: int, direction: str, name: str) -> DataFrame:
    """Add ``name``: the ``value`` struct of the previous ('prev') or next ('next') row of the
    same key in ``order``, looking across chunk borders; NULL at the key's first or last row.

    ``value`` must be a struct whose first field is the order value, so the
    per-chunk summary can pick the first or last row of each chunk by it.
    """
    chunk = "_chunk"
    staged = df.withColumn(chunk, time_chunk(F.col(order), chunk_us)).withColumn("_nv", value)
    w = Window.partitionBy(*keys, chunk).orderBy(order)
    if direction == "prev":
        inside = F.lag("_nv").over(w)
        carries = chunk_carries(staged, keys, chunk, last_of={"nv": F.col("_nv")})
    elif direction == "next":
        inside = F.lead("_nv").over(w)
        carries = chunk_carries(staged, keys, chunk, first_of={"nv": F.col("_nv")})
    else:
        raise ValueError("direction must be 'prev' or 'next'")
    windowed = staged.withColumn("_in", inside)
    joined = windowed.join(carries, [*keys, chunk], "left")
    return (joined.withColumn(name, F.coalesce(F.col("_in"), F.col(f"{direction}_nv")))
            .drop(chunk, "_nv", "_in", f"{direction}_nv"))
