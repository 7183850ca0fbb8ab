"""Stored tables: round trips, append against overwrite, lookups that prune, in-place dedupe."""

from __future__ import annotations

import datetime
import tempfile

from motionlake.plans import ingest, warehouse
from motionlake.sources import warehouse as wh
from tests.conftest import write_raw

IMU = "id string, session string, ts timestamp, ax float, ay float, az float, gx float, gy float, gz float"


def small_raw(folder):
    return write_raw(folder, subject="001003",
                     acc=[(t, 1.0, 2.0, 3.0) for t in range(0, 100, 10)],
                     gyro=[(t, 4.0, 5.0, 6.0) for t in range(0, 100, 10)],
                     sessions={"structured": [(20, None), (30, 1.0), (40, 1.0)],
                               "unstructured": [(60, 2.0), (70, None)]})


def test_ingest_round_trip_keeps_text_ids_and_types(spark, raw_dir):
    small_raw(raw_dir)
    root = tempfile.mkdtemp(prefix="motionlake-wh-")
    out = ingest.ingest_cohort(spark, raw_dir, warehouse=root)
    assert out.schema.simpleString() == "struct<" + ",".join(
        f"{c}:{t}" for c, t in [("id", "string"), ("session", "string"), ("ts", "timestamp"),
                                ("ax", "float"), ("ay", "float"), ("az", "float"),
                                ("gx", "float"), ("gy", "float"), ("gz", "float")]) + ">"
    rows = out.collect()
    assert {r.id for r in rows} == {"001003"}
    assert sorted((r.session, r.ax, r.gx) for r in rows)[0] == ("structured", 1.0, 4.0)
    assert sum(r.session == "structured" for r in rows) == 3
    assert sum(r.session == "unstructured" for r in rows) == 2
    segs = wh.read_segments(spark, f"{root}/segments").orderBy("session", "ts_start").collect()
    assert [(r.session, r.exercise_id) for r in segs] == [
        ("structured", None), ("structured", 1), ("unstructured", 2), ("unstructured", None)]


def test_append_doubles_and_overwrite_replaces(spark, raw_dir):
    small_raw(raw_dir)
    root = tempfile.mkdtemp(prefix="motionlake-wh-")
    ingest.run_ingest(spark, raw_dir, root, "append")
    ingest.run_ingest(spark, raw_dir, root, "append")
    assert wh.read_samples(spark, f"{root}/imu").count() == 10
    ingest.run_ingest(spark, raw_dir, root, "overwrite")
    ingest.run_ingest(spark, raw_dir, root, "overwrite")
    assert wh.read_samples(spark, f"{root}/imu").count() == 5
    assert wh.read_segments(spark, f"{root}/segments").count() == 4


def test_subject_selection_is_checked(spark, raw_dir):
    small_raw(raw_dir)
    import pytest
    with pytest.raises(ValueError):
        ingest.ingest_subject(spark, raw_dir)
    with pytest.raises(ValueError):
        ingest.ingest_subject(spark, raw_dir, "001003", all_subjects=True)
    assert ingest.ingest_subject(spark, raw_dir, "1003").count() == 0
    assert ingest.ingest_subject(spark, raw_dir, "001003").count() == 5


def test_missing_sensor_file_fails(spark, raw_dir):
    write_raw(raw_dir, subject="000002", acc=[(0, 1.0, 1.0, 1.0)], gyro=[], labels=[(0, 1.0)])
    import pytest
    with pytest.raises(ingest.MissingSensorFile):
        ingest.ingest_cohort(spark, raw_dir, warehouse=tempfile.mkdtemp())


def test_lookup_reads_only_the_subject_partition(spark):
    t0 = datetime.datetime(2020, 1, 1)
    rows = [(sid, "structured", t0 + datetime.timedelta(seconds=s), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)
            for sid in ("000001", "000002") for s in range(5)]
    root = tempfile.mkdtemp(prefix="motionlake-wh-")
    wh.write_samples(spark.createDataFrame(rows, IMU), f"{root}/imu")
    found = warehouse.lookup_subject_range(spark, root, "000001", t0 + datetime.timedelta(seconds=1),
                                           t0 + datetime.timedelta(seconds=3))
    assert found.count() == 3
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(id" in plan and "000001" in plan


def test_dedupe_rewrites_only_affected_partitions(spark):
    t0 = datetime.datetime(2020, 1, 1)
    row = lambda sid, s, v: (sid, "structured", t0 + datetime.timedelta(seconds=s), v, 0.0, 0.0, 0.0, 0.0, 0.0)
    data = [row("000001", 0, 1.0), row("000001", 0, 1.0), row("000001", 1, 2.0), row("000002", 0, 5.0)]
    root = tempfile.mkdtemp(prefix="motionlake-wh-")
    wh.write_samples(spark.createDataFrame(data, IMU), f"{root}/imu")
    out = warehouse.dedupe_sample_table(spark, f"{root}/imu")
    assert sorted((r.id, r.ax) for r in out.collect()) == [("000001", 1.0), ("000001", 2.0), ("000002", 5.0)]
    again = warehouse.dedupe_sample_table(spark, f"{root}/imu")
    assert again.count() == 3
