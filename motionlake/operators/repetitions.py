"""Repetitions of an exercise, counted from the spectrum of its motion.

A bout of T seconds is compared with 1 to T full cycles. The swing at k cycles is the squared length of
the k-th Fourier sum of each acceleration axis, added over the axes. The k with the greatest swing is the
number of repetitions.

Fourier sums add up over samples, so a bout is cut into stretches of time that different tasks sum up on
their own, and Spark adds the sums. Each task also sums the plain cosines and sines of the samples' times:
with them the axis's mean, which is known only at the end, is taken out afterwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlake.constants import ACC_CHANNELS

SEGMENT = ("id", "session", "ts_start", "ts_end", "exercise_id")

#: Length of the stretches that a bout is cut into: about 8,000 samples at 100 Hz.
STRETCH_US = 80_000_000

#: Cycle counts whose sums are formed at a time (about 60 MB of cosines for a full stretch).
CYCLES_AT_ONCE = 512

#: Swings that differ by less are equal; the smallest count wins.
TIE = 1e-9

#: Sums of one axis at one count: values times cosine and sine, then cosine and sine alone.
PARTS = ("vc", "vs", "c", "s")


def _fourier_sums(table: pa.Table) -> pa.Table:
    """Sums of one stretch for every count from 0 to the bout's whole seconds.

    At count 0 every cosine is 1, so ``vc`` is the sum of the values and ``c`` their number.
    """
    seconds = table["seconds"][0].as_py()
    turns = 2 * np.pi * table["at_us"].to_numpy() / table["length_us"][0].as_py()
    values = np.stack([table[c].to_numpy().astype(float) for c in ACC_CHANNELS])  # NULL comes as NaN
    known = np.isfinite(values)
    weights = np.concatenate([np.where(known, values, 0), known.astype(float)])
    sums = []
    for first in range(0, seconds + 1, CYCLES_AT_ONCE):
        angle = np.outer(turns, np.arange(first, min(first + CYCLES_AT_ONCE, seconds + 1)))
        sums.append(np.concatenate([weights @ np.cos(angle), weights @ np.sin(angle)]))
    vc, c, vs, s = np.split(np.concatenate(sums, axis=1), 4)
    out = {"bout": np.full(seconds + 1, table["bout"][0].as_py()), "k": np.arange(seconds + 1)}
    for i, axis in enumerate(ACC_CHANNELS):
        out |= {f"{part}_{axis}": sums_of[i] for part, sums_of in zip(PARTS, (vc, vs, c, s))}
        held = values[i][known[i]]
        out[f"low_{axis}"] = np.full(seconds + 1, held.min() if held.size else np.inf)
        out[f"high_{axis}"] = np.full(seconds + 1, held.max() if held.size else -np.inf)
    return pa.table(out)


SUMS_SCHEMA = "bout long, k long, " + ", ".join(
    f"{name}_{axis} double" for axis in ACC_CHANNELS for name in (*PARTS, "low", "high"))


def count_repetitions(samples: DataFrame, segments: DataFrame, stretch_us: int = STRETCH_US) -> DataFrame:
    """(id, session, ts_start, ts_end, exercise_id, repetitions): one row per distinct exercise segment.

    A bout's samples are the distinct (ts, ax, ay, az) of its session from its start up to, but not at,
    its end. NULL, NaN and infinite values are left out. Bouts under one second, and bouts in which
    no axis has two different values, have 0 repetitions.
    """
    length = F.unix_micros("ts_end") - F.unix_micros("ts_start")
    bouts = (segments.where(F.col("exercise_id").isNotNull()).select(*SEGMENT).distinct()
             .withColumn("length_us", length).withColumn("seconds", F.floor(length / F.lit(1_000_000)).cast("long"))
             .withColumn("bout", F.xxhash64(*SEGMENT)))
    stretch = lambda ts: F.floor(F.unix_micros(ts) / F.lit(int(stretch_us))).cast("long")
    # A bout meets its samples in the stretches of time that it touches.
    pieces = (bouts.where(F.col("seconds") >= 1)
              .withColumn("stretch", F.explode(F.sequence(stretch("ts_start"), stretch("ts_end")))))
    placed = samples.select("id", "session", "ts", *ACC_CHANNELS).withColumn("stretch", stretch("ts"))
    inside = placed.join(pieces, ["id", "session", "stretch"]).where((F.col("ts") >= F.col("ts_start")) & (F.col("ts") < F.col("ts_end")))
    at = F.unix_micros("ts") - F.unix_micros("ts_start")
    readings = (inside.select("bout", "stretch", "seconds", "length_us", at.alias("at_us"), *ACC_CHANNELS)
                .repartition("bout", "stretch").distinct())
    sums = readings.groupBy("bout", "stretch").applyInArrow(_fourier_sums, SUMS_SCHEMA)

    totals = sums.groupBy("bout", "k").agg(
        *[F.sum(f"{p}_{a}").alias(f"{p}_{a}") for a in ACC_CHANNELS for p in PARTS],
        *[F.min(f"low_{a}").alias(f"low_{a}") for a in ACC_CHANNELS], *[F.max(f"high_{a}").alias(f"high_{a}") for a in ACC_CHANNELS])
    of_bout = Window.partitionBy("bout")
    swing, moves = F.lit(0.0), F.lit(False)
    for a in ACC_CHANNELS:
        plain = lambda part: F.max(F.when(F.col("k") == 0, F.col(f"{part}_{a}"))).over(of_bout)
        mean = F.when(plain("c") > 0, plain("vc") / plain("c")).otherwise(0.0)
        swing += F.pow(F.col(f"vc_{a}") - mean * F.col(f"c_{a}"), F.lit(2)) + F.pow(F.col(f"vs_{a}") - mean * F.col(f"s_{a}"), F.lit(2))
        moves |= F.col(f"high_{a}") > F.col(f"low_{a}")
    swings = totals.select("bout", "k", swing.alias("swing"), moves.alias("moves")).where("k > 0 AND moves")
    best = F.max("swing").over(of_bout)
    counted = (swings.withColumn("best", best).where(F.col("swing") >= F.col("best") * (1 - TIE))
               .groupBy("bout").agg(F.min("k").alias("repetitions")))
    return bouts.join(counted, "bout", "left").select(*SEGMENT, F.coalesce("repetitions", F.lit(0)).cast("long").alias("repetitions"))
