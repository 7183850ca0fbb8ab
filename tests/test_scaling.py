"""Jobs over many long recordings handle each reading once and keep their work spread over tasks."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import functions as F

from motionlake.operators.segments import annotate_samples
from motionlake.plans import alignment, inputs
from motionlake.sources import warehouse as wh
from motionlake.streaming.incremental import _stage
from tests.conftest import utc_at, write_raw

TICKS = [(0, 1.0, 2.0, 3.0), (10, 2.0, 3.0, 4.0), (25, 3.0, 4.0, 5.0), (30, 4.0, 5.0, 6.0)]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_partitions_are_written_by_several_tasks(spark):
    rows = [(f"{i:06d}", "structured", utc_at(0), utc_at(10), 1) for i in range(40)]
    path = f"{tempfile.mkdtemp(prefix='motionlake-wh-')}/segments"
    wh.write_segments(spark.createDataFrame(rows, "id string, session string, ts_start timestamp, ts_end timestamp, exercise_id int"), path)
    tasks = {name.rsplit("/", 1)[1].split("-")[1] for name in glob.glob(f"{path}/*/*/part-*")}
    assert len(tasks) > 1 and wh.read_segments(spark, path).count() == 40


def test_inventory_examines_each_path_once(spark, raw_dir):
    write_raw(raw_dir, TICKS, TICKS, [(10, None)])
    found = inputs.raw_inventory(spark, raw_dir)
    assert [(r.id, r.ingestable) for r in found.collect()] == [("000001", True)]
    assert "FileScan" not in plan(found)


def test_sessions_are_cut_without_a_shuffle_of_the_grid(spark, raw_dir):
    write_raw(raw_dir, TICKS, TICKS, [(10, None), (20, 3.0)])
    clipped = alignment.clip_to_session(spark, raw_dir)
    assert clipped.count() == 2
    assert "SortMergeJoin" not in plan(clipped)


def test_sample_rate_reads_each_sensor_once(spark, raw_dir):
    write_raw(raw_dir, TICKS + TICKS[:1], TICKS[:1], [])
    rates = inputs.device_sample_rate(spark, raw_dir)
    assert plan(rates).count("FileScan") == 2
    got = {r.file_path[:3]: (r.n_rows, r.n_times, r.rate_hz, r.on_grid_share) for r in rates.collect()}
    assert got == {"acc": (5, 4, 100.0, 0.75), "gyr": (1, 1, None, 1.0)}


def test_equal_tagged_samples_are_dropped_without_a_shuffle(spark):
    samples = spark.createDataFrame([("1", "s", utc_at(t), float("nan")) for t in (0, 10, 10, 20)], "id string, session string, ts timestamp, ax float")
    segments = spark.createDataFrame([("1", "s", utc_at(10), utc_at(20), 7)], "id string, session string, ts_start timestamp, ts_end timestamp, exercise_id int")
    once, every = (annotate_samples(samples, segments, distinct=d) for d in (True, False))
    assert plan(once).count("Exchange") == plan(every).count("Exchange")
    assert sorted((r.ts, r.exercise_id or 0) for r in once.collect()) == [(utc_at(0), 0), (utc_at(10), 7), (utc_at(20), 7)]
    assert every.count() == 4


def test_rows_of_one_file_are_staged_by_several_tasks(spark):
    rows = spark.range(400).select(F.format_string("acc/TRL-%06d_acc.parquet", F.col("id") % 40).alias("file_path"), "id").coalesce(1)
    path = tempfile.mkdtemp(prefix="motionlake-staged-")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        _stage(rows, 0, path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    tasks = {name.rsplit("/", 1)[1].split("-")[1] for name in glob.glob(f"{path}/*/*/part-*")}
    assert len(tasks) > 1 and spark.read.parquet(path).count() == 400
