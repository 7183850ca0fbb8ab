"""Jobs that align the two sensors on the 10 ms grid, and reports on what alignment does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.constants import CHANNELS, DEFAULT_CHUNK_TICKS, GYRO_CHANNELS, STEP_US
from motionlake.operators import align
from motionlake.operators.joins import join_per_key
from motionlake.operators.segments import label_extent
from motionlake.plans import tables
from motionlake.sources.raw import first_and_last_times
from motionlake.sources.warehouse import _not_null


def _sensors(spark: SparkSession, data_dir: str):
    return tables.acc_samples(spark, data_dir), tables.gyro_samples(spark, data_dir)


def _ends(spark: SparkSession, data_dir: str):
    """Each sensor's first and last times, which are all that bounds and grids need."""
    return (first_and_last_times(tables.raw_acc(spark, data_dir)), first_and_last_times(tables.raw_gyro(spark, data_dir)))


def _grid_rows(spark: SparkSession, data_dir: str, chunk_ticks: int, **columns) -> DataFrame:
    return align.grid_rows(*_sensors(spark, data_dir), chunk_ticks, align.subject_grids(*_ends(spark, data_dir)), **columns)


def merge_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accelerometer and gyroscope readings paired by exact instant, unpaired ones kept."""
    return align.merge_sensors(*_sensors(spark, data_dir))


def recording_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sample instant per subject over both sensors."""
    return align.recording_bounds(*_ends(spark, data_dir))


def time_grid(spark: SparkSession, data_dir: str, chunk_ticks: int = DEFAULT_CHUNK_TICKS) -> DataFrame:
    """Every 10 ms tick of each subject's recording, anchored at its first sample."""
    return align.time_grid(*_ends(spark, data_dir), chunk_ticks=chunk_ticks)


def reindex_to_grid(spark: SparkSession, data_dir: str, chunk_ticks: int = DEFAULT_CHUNK_TICKS) -> DataFrame:
    """Merged readings on the grid; empty ticks NULL, off-grid readings dropped."""
    return align.expand(_grid_rows(spark, data_dir, chunk_ticks), "reindex")


def interpolate_linear(spark: SparkSession, data_dir: str, chunk_ticks: int = DEFAULT_CHUNK_TICKS) -> DataFrame:
    """Grid with accelerometer interior gaps filled by straight lines in time."""
    return align.expand(_grid_rows(spark, data_dir, chunk_ticks), "interpolate")


def align_sensors(spark: SparkSession, data_dir: str, chunk_ticks: int = DEFAULT_CHUNK_TICKS) -> DataFrame:
    """Six-channel 100 Hz series per subject with every gap filled."""
    return align.expand(_grid_rows(spark, data_dir, chunk_ticks), "fill")


forward_fill = align_sensors


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned samples in the stored types: text id, instant, 32-bit channels; NULL keys fail."""
    aligned = align_sensors(spark, data_dir)
    typed = aligned.select(F.col("id").cast("string").alias("id"), F.col("ts").cast("timestamp").alias("ts"),
                           *[F.col(c).cast("float").alias(c) for c in CHANNELS])
    return _not_null(typed, ["id", "ts"], "aligned samples")


def offgrid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that alignment drops because they fall between ticks, with their offset."""
    return align.offgrid_readings(*_sensors(spark, data_dir))


def sensor_coverage(spark: SparkSession, data_dir: str, chunk_ticks: int = DEFAULT_CHUNK_TICKS) -> DataFrame:
    """Per subject: grid ticks, distinct raw times and on-grid readings per sensor."""
    acc, gyro = _sensors(spark, data_dir)
    grids = align.subject_grids(*_ends(spark, data_dir))
    raw = (acc.select("id", "ts", F.lit("acc").alias("s"))
           .unionByName(gyro.select("id", "ts", F.lit("gyro").alias("s")))
           .groupBy("id").agg(F.count_distinct(F.when(F.col("s") == "acc", F.col("ts"))).alias("acc_raw"),
                              F.count_distinct(F.when(F.col("s") == "gyro", F.col("ts"))).alias("gyro_raw")))
    rows = align.grid_rows(acc, gyro, chunk_ticks, grids)
    on_grid = rows.groupBy("id").agg(F.sum(F.col("has_acc").cast("long")).alias("acc_on_grid"),
                                     F.sum(F.col("has_gyro").cast("long")).alias("gyro_on_grid"))
    out = grids.select("id", "n_ticks").join(raw, "id", "left").join(on_grid, "id", "left")
    return out.select(
        "id", "n_ticks", F.coalesce("acc_raw", F.lit(0)).alias("acc_raw"),
        F.coalesce("gyro_raw", F.lit(0)).alias("gyro_raw"),
        F.coalesce("acc_on_grid", F.lit(0)).cast("long").alias("acc_on_grid"),
        F.coalesce("gyro_on_grid", F.lit(0)).cast("long").alias("gyro_on_grid"),
        (F.coalesce("acc_on_grid", F.lit(0)) / F.col("n_ticks")).cast("double").alias("acc_coverage"),
        (F.coalesce("gyro_on_grid", F.lit(0)) / F.col("n_ticks")).cast("double").alias("gyro_coverage"))


def gyro_only_times(spark: SparkSession, data_dir: str, chunk_ticks: int = DEFAULT_CHUNK_TICKS) -> DataFrame:
    """Grid ticks with a gyroscope value but no accelerometer row at that instant."""
    rows = _grid_rows(spark, data_dir, chunk_ticks)
    first_acc = rows.where("has_acc").groupBy("id").agg(F.min("tick").alias("first_acc"))
    gyro_present = F.lit(False)
    for ch in GYRO_CHANNELS:
        gyro_present = gyro_present | F.col(ch).isNotNull()
    joined = join_per_key(rows.where(gyro_present & ~F.col("has_acc")), first_acc, "id", "left")
    ts = F.timestamp_micros(F.col("start_us") + F.col("tick") * F.lit(STEP_US))
    leading = F.col("first_acc").isNull() | (F.col("tick") < F.col("first_acc"))
    return joined.select("id", ts.alias("ts"), leading.alias("leading"))


def fill_gap_report(spark: SparkSession, data_dir: str, chunk_ticks: int = DEFAULT_CHUNK_TICKS) -> DataFrame:
    """Runs of consecutive grid ticks where a sensor's first channel is NULL before filling.

    'acc' runs are ticks with ax missing, 'gyro' runs ticks with gx missing;
    kind is 'leading' (before the first present value), 'trailing' (after the
    last) or 'interior'. A channel never present gives one leading run over
    the whole grid. Every run is read off one row of the compact grid: the
    present tick that ends it (with the previous present tick) or, for a
    trailing run, the last present tick; no join or second pass is needed.
    """
    rows = _grid_rows(spark, data_dir, chunk_ticks, ahead=("ax", "gx"), behind=("ax", "gx"), every_next=True)
    last_tick = F.col("n_ticks") - 1
    runs = []
    for sensor, ch in (("acc", "ax"), ("gyro", "gx")):
        here = F.col(ch).isNotNull()
        q, n, p = F.col(f"q_{ch}"), F.col(f"n_{ch}"), F.col(f"p_{ch}")
        tick = F.col("tick")

        def run(cond, lo, hi, kind, s=sensor):
            return F.when(cond & (lo <= hi), F.struct(F.lit(s).alias("sensor"), lo.alias("lo"), hi.alias("hi"),
                                                       F.lit(kind).alias("kind")))
        runs += [
            run(here & q.isNotNull(), q["t"] + 1, tick - 1, "interior"),
            run(here & q.isNull(), F.lit(0).cast("long"), tick - 1, "leading"),
            run(here & n.isNull(), tick + 1, last_tick, "trailing"),
            run((tick == 0) & ~here & p.isNull() & n.isNull(), F.lit(0).cast("long"), last_tick, "leading"),
        ]
    gaps = rows.select("id", "start_us", F.explode(F.array(*runs)).alias("g")).where(F.col("g").isNotNull())
    return gaps.select(
        "id", F.col("g")["sensor"].alias("sensor"),
        F.timestamp_micros(F.col("start_us") + F.col("g")["lo"] * F.lit(STEP_US)).alias("gap_start"),
        F.timestamp_micros(F.col("start_us") + F.col("g")["hi"] * F.lit(STEP_US)).alias("gap_end"),
        (F.col("g")["hi"] - F.col("g")["lo"] + 1).alias("n_ticks"), F.col("g")["kind"].alias("kind"))


def clip_to_session(spark: SparkSession, data_dir: str, chunk_ticks: int = DEFAULT_CHUNK_TICKS) -> DataFrame:
    """Aligned series cut to each labelled session's extent (rest included); DOUBLE channels."""
    bounds = align.subject_grids(*_ends(spark, data_dir))
    rows = align.grid_rows(*_sensors(spark, data_dir), chunk_ticks, bounds)
    extents = label_extent(tables.label_rows(spark, data_dir))
    return align.clip_rows(rows, extents, bounds, "fill", chunk_ticks)


def labels_outside_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label sessions that start before or end after their subject's sensor recording."""
    bounds = align.recording_bounds(*_ends(spark, data_dir)).select(
        "id", F.col("ts_start").alias("rec_start"), F.col("ts_end").alias("rec_end"))
    extents = label_extent(tables.label_rows(spark, data_dir))
    joined = join_per_key(extents, bounds, "id", "left")
    early_us = F.unix_micros("rec_start") - F.unix_micros("ts_start")
    late_us = F.unix_micros("ts_end") - F.unix_micros("rec_end")
    early = F.when(F.col("rec_start").isNotNull(),
                   F.greatest(F.lit(0).cast("long"), (early_us / F.lit(1000)).cast("long")))
    late = F.when(F.col("rec_end").isNotNull(),
                  F.greatest(F.lit(0).cast("long"), (late_us / F.lit(1000)).cast("long")))
    outside = F.col("rec_start").isNull() | (early_us > 0) | (late_us > 0)
    return joined.where(outside).select("id", "session", early.alias("early_ms"), late.alias("late_ms"))
