"""Comparison of a newly recorded cohort with the earlier warehouse, before the two are pooled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.constants import CHANNELS
from motionlake.operators.distributions import distribution_gap
from motionlake.plans import recognition, warehouse


def signal_shift(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """(exercise_id, channel, n_earlier, n_new, shift) for two tables of tagged samples.

    Repeated rows of a cohort count once. A NULL exercise stands for rest and unlabelled samples.
    """
    return shift_of_distinct(earlier.distinct(), new.distinct())


def shift_of_distinct(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """:func:`signal_shift` for tables without repeated rows."""
    both = earlier.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    values = both.select("exercise_id", "new", F.inline(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(c).alias("value")) for c in CHANNELS])))
    gaps = distribution_gap(values, ["exercise_id", "channel"], "value", "new")
    return gaps.select("exercise_id", "channel", F.col("n_first").alias("n_earlier"), F.col("n_second").alias("n_new"),
                       F.col("gap").alias("shift"))


def cohort_signal_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exercise and channel, how far the raw cohort's motion differs from the stored cohort's."""
    return shift_of_distinct(warehouse.annotate_samples(spark, data_dir, distinct=True),
                             recognition.labelled_samples(spark, data_dir, distinct=True))
