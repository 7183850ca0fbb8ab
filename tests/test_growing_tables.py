"""Tables that are folders of part files, gain rows between runs, or hold unusual names and times."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from motionlake.functions.timestamps import dst_problem
from motionlake.operators.align import merge_sensors
from motionlake.plans import ingest, inputs, labels, tables
from motionlake.plans.inputs import quarantine_reasons
from motionlake.sources import warehouse as wh
from motionlake.streaming import incremental, limits
from tests.conftest import write_raw

TICKS = [(0, 1.0, 2.0, 3.0), (10, 2.0, 3.0, 4.0), (20, 3.0, 4.0, 5.0)]
LABELS = [(0, None), (10, 3.0), (20, None)]
RAW = ("accel_samples", "gyro_samples", "label_samples")


def subject_tables(subject: str) -> dict[str, pa.Table]:
    folder = write_raw(tempfile.mkdtemp(prefix="motionlake-raw-"), TICKS, TICKS, LABELS, subject)
    return {name: pq.read_table(f"{folder}/{name}.parquet") for name in RAW}


def as_parts(*subjects: str) -> str:
    """A raw data set whose tables are folders with one part file for each subject."""
    folder = tempfile.mkdtemp(prefix="motionlake-raw-")
    for k, subject in enumerate(subjects):
        for name, table in subject_tables(subject).items():
            os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
            pq.write_table(table, f"{folder}/{name}.parquet/part-{k:05d}.parquet")
    return folder


def test_second_run_in_a_session_finds_added_subjects(spark):
    folder = tempfile.mkdtemp(prefix="motionlake-raw-")
    one, two = subject_tables("001003"), subject_tables("001004")
    for name in RAW:
        pq.write_table(one[name], f"{folder}/{name}.parquet")
    assert {r["id"] for r in ingest.ingest_cohort(spark, folder).collect()} == {"001003"}
    for name in RAW:
        pq.write_table(pa.concat_tables([one[name], two[name]]), f"{folder}/{name}.parquet")
    assert {r["id"] for r in ingest.ingest_cohort(spark, folder).collect()} == {"001003", "001004"}


def test_streams_read_folder_tables(spark):
    folder = as_parts("001003", "001004")
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(incremental.stream_label_segments(spark, folder)) == rows(labels.label_segments(spark, folder)) != []
    assert rows(incremental.stream_ingest_raw_files(spark, folder)) == rows(ingest.ingest_cohort(spark, folder)) != []
    assert limits.stream_saturation_alerts(spark, folder).count() == 0


def test_first_reading_in_table_order_wins_across_part_files(spark):
    folder = tempfile.mkdtemp(prefix="motionlake-raw-")
    for name in RAW[:2]:
        os.makedirs(f"{folder}/{name}.parquet")
    for k in range(6):
        part = write_raw(tempfile.mkdtemp(prefix="motionlake-raw-"), [(0, float(k), 0.0, 0.0)], [(0, float(k), 0.0, 0.0)])
        for name in RAW[:2]:
            os.replace(f"{part}/{name}.parquet", f"{folder}/{name}.parquet/part-{k:05d}.parquet")
    merged = merge_sensors(tables.acc_samples(spark, folder), tables.gyro_samples(spark, folder)).collect()
    assert [(r["ax"], r["gx"]) for r in merged] == [(0.0, 0.0)]


def test_subject_with_a_third_name_field(spark):
    folder = as_parts("001003-b")
    assert ingest.ingest_subject(spark, folder, "001003").count() == ingest.ingest_cohort(spark, folder).count() == 3


def test_clock_changes_after_the_listed_years(spark):
    walls = spark.sql("SELECT timestamp_ntz'2101-03-13 02:30:00' w UNION ALL SELECT timestamp_ntz'2101-03-14 02:30:00'")
    assert {r[0].day: r[1] for r in walls.select("w", dst_problem(F.col("w"))).collect()} == {13: "nonexistent", 14: None}


def test_sinks_need_both_sensor_files_and_count_all_gaps(spark):
    folder = as_parts(*(f"{n:06d}" for n in range(25)))
    gyro = pq.read_table(f"{folder}/gyro_samples.parquet/part-00000.parquet")
    for k in range(25):
        pq.write_table(gyro.slice(0, 0), f"{folder}/gyro_samples.parquet/part-{k:05d}.parquet")
    with pytest.raises(ingest.MissingSensorFile, match="25 labelled subjects"):
        ingest.sink_imu(spark, folder)


def test_quarantine_keeps_every_row_without_a_valid_time(spark):
    """Rows whose time cannot be read never count as repeats of each other."""
    rows = [("f", "no time", "acc", float(i), 0.0, 0.0) for i in range(20)]
    rows += [("f", "2016-02-17 11:25:00.000", "acc", x, 0.0, 0.0) for x in (1.0, 2.0)]
    found = quarantine_reasons(spark.createDataFrame(rows, "file_path string, Timestamp string, sensor string, x double, y double, z double"))
    reasons = sorted(tuple(r["reasons"]) for r in found.collect())
    assert reasons == [("bad_time",)] * 20 + [("conflicting_repeat",)] * 2


def test_streams_leave_tables_with_similar_names_alone(spark):
    folder = as_parts("001003")
    other = as_parts("001004")
    for name in RAW:
        os.rename(f"{other}/{name}.parquet", f"{folder}/{name}_backup.parquet")
    assert {r["id"] for r in incremental.stream_ingest_raw_files(spark, folder).collect()} == {"001003"}


def test_late_first_reading_empties_a_short_session(spark):
    """A session of one tick is stored; then a reading arrives that shifts the grid by 5 ms."""
    folder, work = as_parts("001003", "001004"), tempfile.mkdtemp(prefix="motionlake-stream-")
    one_tick = write_raw(tempfile.mkdtemp(prefix="motionlake-raw-"), TICKS, TICKS, [(10, 1.0)], "001003")
    late = write_raw(tempfile.mkdtemp(prefix="motionlake-raw-"), [(-5, 9.0, 9.0, 9.0)], [], [], "001003")
    os.replace(f"{one_tick}/label_samples.parquet", f"{folder}/label_samples.parquet/part-00000.parquet")
    ids = lambda df: sorted(r["id"] for r in df.collect())
    stored = lambda: wh.read_samples(spark, f"{work}/warehouse/imu")
    incremental.stream_ingest(spark, folder, f"{work}/warehouse", work)
    assert ids(stored()) == ["001003"] + ["001004"] * 3
    os.replace(f"{late}/accel_samples.parquet", f"{folder}/accel_samples.parquet/part-00002.parquet")
    incremental.stream_ingest(spark, folder, f"{work}/warehouse", work)
    assert ids(stored()) == ids(ingest.ingest_cohort(spark, folder)) == ["001004"] * 3


def test_clean_rows_of_the_quarantine_are_raw_tables_again(spark):
    out = tempfile.mkdtemp(prefix="motionlake-out-")
    rows = [(20, 1.0, 1.0, 1.0), (0, 2.0, 2.0, 2.0), (10, 500.0, 0.0, 0.0), (0, 2.0, 2.0, 2.0)]
    folder = write_raw(tempfile.mkdtemp(prefix="motionlake-raw-"), rows, TICKS, LABELS)
    held = [tuple(r)[2:] for r in inputs.raw_quarantine(spark, folder, out).collect()]
    assert held == [("acc", "over_limit")]
    clean = tables.raw_acc(spark, f"{out}/clean").orderBy("_ord").collect()
    assert [r["Accelerometer_X"] for r in clean] == [1.0, 2.0, 2.0]
    assert merge_sensors(tables.acc_samples(spark, f"{out}/clean"), tables.gyro_samples(spark, f"{out}/clean")).count() == 3
