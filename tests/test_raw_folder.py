"""Ingest of a delivered folder: one file per subject and stream, with codes of different types."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from motionlake.plans import ingest
from motionlake.sources import warehouse as wh
from motionlake.sources.raw_folder import RawFolderError
from tests.conftest import local_text, write_raw

TICKS = range(0, 100, 10)


def write_file(root: str, path: str, times, **columns) -> None:
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    pq.write_table(pa.table({"Timestamp": [local_text(t) for t in times], **columns}), f"{root}/{path}")


def deliver(root: str, subject: str, codes: pa.Array, session: str = "structured", value: float = 1.0) -> None:
    axes = lambda name: {f"{name}_{a}": [value] * 10 for a in "XYZ"}
    write_file(root, f"acc/TRL-{subject}_acc.parquet", TICKS, **axes("Accelerometer"))
    write_file(root, f"gyro/TRL-{subject}_gyro.parquet", TICKS, **axes("Gyroscope"), Battery=["ok"] * 10)
    write_file(root, f"exercise_labels/{session}/TRL-{subject}_labels.parquet", range(0, 30, 10), Exercise=codes)


@pytest.fixture
def folder():
    # The words of the layout also occur above the root.
    return tempfile.mkdtemp(prefix="acc-") + "/acc/exercise_labels/raw"


def test_integer_and_floating_codes_in_one_run(spark, folder):
    deliver(folder, "000001", pa.array([None, 3, 3], pa.int64()))
    deliver(folder, "000002", pa.array([float("nan"), 4.0, None]), "unstructured", 2.0)
    deliver(folder, "000003", pa.array([None] * 3, pa.float64()))
    write_file(folder, "notes/TRL-000009_acc.parquet", [0], Note=["not a recording"])
    root = tempfile.mkdtemp(prefix="motionlake-wh-")
    rows = ingest.ingest_raw_folder(spark, folder, root).collect()
    assert sorted({(r.id, r.session, r.ax, r.gz) for r in rows}) == [
        ("000001", "structured", 1.0, 1.0), ("000002", "unstructured", 2.0, 2.0), ("000003", "structured", 1.0, 1.0)]
    assert len(rows) == 9
    codes = wh.read_segments(spark, f"{root}/segments").orderBy("id", "ts_start").collect()
    assert [(r.id, r.exercise_id) for r in codes] == [("000001", None), ("000001", 3), ("000002", None), ("000002", 4),
                                                      ("000002", None), ("000003", None)]


def test_equals_ingest_of_the_flattened_tables(spark, folder, raw_dir):
    deliver(folder, "000001", pa.array([1, 1, 2], pa.int64()))
    write_raw(raw_dir, [(t, 1.0, 1.0, 1.0) for t in TICKS], [(t, 1.0, 1.0, 1.0) for t in TICKS], [(0, 1.0), (10, 1.0), (20, 2.0)])
    assert sorted(ingest.ingest_raw_folder(spark, folder).collect()) == sorted(ingest.ingest_cohort(spark, raw_dir).collect())


def test_one_subject_opens_only_its_files(spark, folder):
    deliver(folder, "000001", pa.array([1, 1, 1], pa.int64()))
    write_file(folder, "acc/TRL-000002_acc.parquet", [0], Wrong=[1])
    assert {r.id for r in ingest.ingest_raw_folder(spark, folder, subject="000001").collect()} == {"000001"}
    with pytest.raises(RawFolderError, match="Accelerometer_X"):
        ingest.ingest_raw_folder(spark, folder)


def test_labelled_subject_needs_both_sensor_files(spark, folder):
    deliver(folder, "000001", pa.array([1, 1, 1], pa.int64()))
    write_file(folder, "exercise_labels/structured/TRL-000002_labels.parquet", [0], Exercise=[1])
    with pytest.raises(ingest.MissingSensorFile, match="000002"):
        ingest.ingest_raw_folder(spark, folder)
