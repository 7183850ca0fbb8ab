"""Comparison of two samples of values, for many groups at once.

The largest gap between two distributions needs both running counts in order of value. A group may
hold a large share of all rows, so its values are not put in order in one task: equal values are counted
first, the counts are range-sorted over all tasks, and each task learns what the ones before it hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlake.operators.joins import join_per_key
from motionlake.session import stored


def distribution_gap(values: DataFrame, keys: Sequence[str], value: str, second: str) -> DataFrame:
    """(keys, n_first, n_second, gap): how far two samples of ``value`` differ in each group.

    ``second`` is a boolean column that tells the samples apart. ``gap`` is the largest absolute difference,
    over all values v, between the samples' shares of values at or below v: 0 for equal distributions, 1
    without overlap, NULL if a sample is empty. NULL and NaN values do not count, but their group appears.
    """
    known = F.col(value).isNotNull() & ~F.isnan(value)
    counted = values.groupBy(*keys, F.when(known, F.col(value)).alias("_v")).agg(
        F.count_if(known & ~F.col(second)).alias("_a"), F.count_if(known & F.col(second)).alias("_b"))
    # The places of rows must not change when a task runs again, so the sorted counts are kept.
    placed = stored(counted.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id()), "value-counts")
    shares = placed.groupBy(*keys, "_part").agg(F.sum("_a").alias("_sa"), F.sum("_b").alias("_sb"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    shares = shares.select(
        *[F.struct(F.col(k)).alias(k) for k in keys], "_part",  # structs, so that NULL keys match in the join
        *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in ("_sa", "_sb")],
        *[F.sum(s).over(whole).alias(f"{s}_all") for s in ("_sa", "_sb")])
    running = Window.partitionBy("_part", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = placed.select(*[F.struct(F.col(k)).alias(k) for k in keys], "_part",
                         F.sum("_a").over(running).alias("_ra"), F.sum("_b").over(running).alias("_rb"))
    joined = join_per_key(sums, shares, [*keys, "_part"])
    share = lambda s, r: (F.col(r) + F.col(f"{s}_before")) / F.when(F.col(f"{s}_all") > 0, F.col(f"{s}_all"))
    return (joined.groupBy(*keys)
            .agg(F.first("_sa_all").alias("n_first"), F.first("_sb_all").alias("n_second"),
                 F.max(F.abs(share("_sa", "_ra") - share("_sb", "_rb"))).alias("gap"))
            .select(*[F.col(k)[k].alias(k) for k in keys], "n_first", "n_second", "gap"))
