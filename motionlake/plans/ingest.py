"""Ingest: raw recordings to the two partitioned warehouse tables.

For every subject with sensor and label files, the sensors are aligned on
the 10 ms grid, the aligned series is clipped to each labelled session's
extent (rest included, both ends inclusive) and stored with 32-bit channels;
the labels are stored as run-length segments. Both tables are partitioned by
(session, id). A whole cohort is one plan and two writes.

Write modes: 'append' (default) adds rows, so a rerun duplicates them;
'overwrite' replaces exactly the (session, id) partitions being written, so
reruns and restarts never duplicate rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.constants import DEFAULT_CHUNK_TICKS, RAW_ZONE
from motionlake.functions.paths import subject_id
from motionlake.operators import align
from motionlake.operators.quality import VIOLATION_SCHEMA, ValidationError, check_stored, validation_report
from motionlake.operators.segments import label_segments, segments_and_extents
from motionlake.plans import inputs, tables
from motionlake.plans.tables import SAMPLES_DIR, SEGMENTS_DIR
from motionlake.session import configure, shared_dir
from motionlake.sources import warehouse as wh
from motionlake.sources.raw import first_and_last_times, scan_accelerometer, scan_gyroscope, scan_labels
from motionlake.sources.raw_folder import read_raw_folder

#: Subject ingested by :func:`ingest_one_subject` (an id from the study's raw files).
EXAMPLE_SUBJECT = "001003"


class MissingSensorFile(Exception):
    """A labelled subject lacks its accelerometer or gyroscope file."""


def check_inputs(spark: SparkSession, data_dir: str, subject: str | None = None) -> None:
    """Fail when a labelled subject lacks a sensor file (a glob would silently skip it)."""
    check_inventory(inputs.raw_inventory(spark, data_dir), subject)


def check_inventory(inv: DataFrame, subject: str | None = None) -> None:
    """:func:`check_inputs` for an inventory of raw files."""
    if subject is not None:
        inv = inv.where(F.col("id") == F.lit(subject))
    bad = inv.where((F.col("has_structured") | F.col("has_unstructured"))
                    & ~(F.col("has_acc") & F.col("has_gyro")))
    found = bad.agg(F.count("*").alias("n"), F.slice(F.array_sort(F.collect_set("id")), 1, 20).alias("some")).first()
    if found["n"]:
        raise MissingSensorFile(f"{found['n']} labelled subjects without both sensor files, first {found['some']}; "
                                "raw_inventory lists all")


class Recordings(NamedTuple):
    """Parsed raw rows in table order, and each subject's grid (see :func:`align.subject_grids`)."""

    acc: DataFrame
    gyro: DataFrame
    labels: DataFrame
    grids: DataFrame


def parse_recordings(acc: DataFrame, gyro: DataFrame, labels: DataFrame) -> Recordings:
    """Parse raw rows that carry their ``file_path``. The grids need only each file's first and last time."""
    grids = align.subject_grids(first_and_last_times(acc), first_and_last_times(gyro))
    return Recordings(scan_accelerometer(acc, RAW_ZONE, keep_order=True), scan_gyroscope(gyro, RAW_ZONE, keep_order=True),
                      scan_labels(labels, RAW_ZONE, keep_order=True), grids)


def raw_inputs(spark: SparkSession, data_dir: str, subject: str | None) -> Recordings:
    """The parsed recordings of the raw tables; with ``subject``, only that subject's rows (the
    file-name test reaches the Parquet reader)."""
    raw = [table(spark, data_dir) for table in (tables.raw_acc, tables.raw_gyro, tables.raw_labels)]
    if subject is not None:
        # The name test can be pushed to the Parquet reader; the exact id test follows.
        raw = [df.where(F.col("file_path").contains(f"-{subject}") & (subject_id(F.col("file_path")) == F.lit(subject))) for df in raw]
    return parse_recordings(*raw)


def ingest_frames(recordings: Recordings, chunk_ticks: int = DEFAULT_CHUNK_TICKS) -> tuple[DataFrame, DataFrame]:
    """(samples, segments) ready to store: aligned, session-clipped, typed samples and
    run-length label segments."""
    acc, gyro, labels, grids = recordings
    rows = align.grid_rows(acc, gyro, chunk_ticks, grids)
    segments, extents = segments_and_extents(labels)
    clipped = align.clip_rows(rows, extents, grids, "fill", chunk_ticks)
    return wh.conform_samples(clipped), wh.conform_segments(segments)


def run_ingest(spark: SparkSession, data_dir: str, warehouse: str, mode: str = "append",
               subject: str | None = None, chunk_ticks: int = DEFAULT_CHUNK_TICKS) -> None:
    """Ingest the raw folder into ``warehouse`` (both tables)."""
    check_inputs(spark, data_dir, subject)
    _store(*ingest_frames(raw_inputs(spark, data_dir, subject), chunk_ticks), warehouse, mode)


def _store(samples: DataFrame, segments: DataFrame, warehouse: str, mode: str) -> None:
    wh.write_samples(samples, f"{warehouse}/{SAMPLES_DIR}", mode)
    wh.write_segments(segments, f"{warehouse}/{SEGMENTS_DIR}", mode)


def ingest_cohort(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                  mode: str = "append") -> DataFrame:
    """Ingest every raw subject; returns the stored sample table as read back."""
    root = warehouse or shared_dir(spark, "warehouse")
    run_ingest(spark, data_dir, root, mode)
    return wh.read_samples(spark, f"{root}/{SAMPLES_DIR}")


def ingest_raw_folder(spark: SparkSession, root: str, warehouse: str | None = None, mode: str = "append",
                      subject: str | None = None) -> DataFrame:
    """Ingest a delivered folder with one file per subject and stream (see
    :mod:`motionlake.sources.raw_folder`); returns the stored sample table as read back.

    A session without a label file is absent. ``subject`` limits the run to one subject's files.
    """
    configure(spark)
    files, acc, gyro, labels = read_raw_folder(spark, root, subject)
    check_inventory(inputs.file_inventory(files), subject)
    target = warehouse or shared_dir(spark, "warehouse")
    _store(*ingest_frames(parse_recordings(acc, gyro, labels)), target, mode)
    return wh.read_samples(spark, f"{target}/{SAMPLES_DIR}")


def ingest_subject(spark: SparkSession, data_dir: str, subject: str | None = None,
                   all_subjects: bool = False, warehouse: str | None = None,
                   mode: str = "append") -> DataFrame:
    """Ingest one named subject (compared exactly as text); only its partitions are written.

    Naming no subject, or a subject together with ``all_subjects``, is an error.
    """
    if subject is None and not all_subjects:
        raise ValueError("name a subject, or ask for all subjects")
    if subject is not None and all_subjects:
        raise ValueError("name a subject or ask for all subjects, not both")
    if all_subjects:
        return ingest_cohort(spark, data_dir, warehouse, mode)
    root = warehouse or shared_dir(spark, "warehouse")
    run_ingest(spark, data_dir, root, mode, subject=subject)
    samples = wh.read_samples(spark, f"{root}/{SAMPLES_DIR}")
    return samples.where(F.col("id") == F.lit(subject))


def ingest_one_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`ingest_subject` for :data:`EXAMPLE_SUBJECT` into a fresh warehouse."""
    return ingest_subject(spark, data_dir, EXAMPLE_SUBJECT)


def sink_imu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ingested samples in a fresh sample table (append) and read them back."""
    check_inputs(spark, data_dir)
    samples, _ = ingest_frames(raw_inputs(spark, data_dir, None))
    path = f"{shared_dir(spark, 'sink-imu')}/{SAMPLES_DIR}"
    wh.write_samples(samples, path, "append")
    return wh.read_samples(spark, path)


def sink_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the label segments in a fresh segment table and read them back."""
    segments = wh.conform_segments(label_segments(tables.label_rows(spark, data_dir)))
    path = f"{shared_dir(spark, 'sink-segments')}/{SEGMENTS_DIR}"
    wh.write_segments(segments, path, "append")
    return wh.read_segments(spark, path)


def _seed_warehouse(spark: SparkSession, data_dir: str) -> str:
    """A fresh warehouse holding the earlier cohort's stored tables, as they are."""
    root = shared_dir(spark, "warehouse")
    wh.write_samples(tables.imu_store(spark, data_dir), f"{root}/{SAMPLES_DIR}", "append")
    wh.write_segments(tables.segment_store(spark, data_dir), f"{root}/{SEGMENTS_DIR}", "append")
    return root


def reingest_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun ingest twice in overwrite mode against the earlier warehouse.

    Each run replaces only the (session, id) partitions it writes, so the
    result holds the untouched earlier partitions once and the new rows once.
    """
    root = _seed_warehouse(spark, data_dir)
    for _ in range(2):
        run_ingest(spark, data_dir, root, "overwrite")
    return wh.read_samples(spark, f"{root}/{SAMPLES_DIR}")


def merge_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a newly ingested cohort to the earlier warehouse; read back the sample table."""
    root = _seed_warehouse(spark, data_dir)
    run_ingest(spark, data_dir, root, "append")
    return wh.read_samples(spark, f"{root}/{SAMPLES_DIR}")


def ingest_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw cohort, then run the three warehouse rules on what was stored."""
    root = shared_dir(spark, "warehouse")
    run_ingest(spark, data_dir, root, "append")
    samples = wh.read_samples(spark, f"{root}/{SAMPLES_DIR}")
    segments = wh.read_segments(spark, f"{root}/{SEGMENTS_DIR}")
    return validation_report(samples, segments)


def warehouse_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw cohort to the earlier warehouse, validate all that is stored there then, and
    return the violating rows of the three rules."""
    root = _seed_warehouse(spark, data_dir)
    run_ingest(spark, data_dir, root, "append")
    try:
        check_stored(tables.imu_store(spark, root), tables.segment_store(spark, root))
    except ValidationError as failure:
        return failure.rows
    return spark.createDataFrame([], VIOLATION_SCHEMA)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingested (subject, session): samples, duration, exercise share and local start date."""
    check_inputs(spark, data_dir)
    samples, segments = ingest_frames(raw_inputs(spark, data_dir, None))
    spans = samples.groupBy("id", "session").agg(
        F.count(F.lit(1)).alias("n_samples"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    seconds = (F.unix_micros("ts_end") - F.unix_micros("ts_start")) / F.lit(1e6)
    share = segments.groupBy("id", "session").agg(
        F.sum(F.when(F.col("exercise_id").isNotNull(), seconds).otherwise(F.lit(0.0))).alias("ex_s"),
        ((F.unix_micros(F.max("ts_end")) - F.unix_micros(F.min("ts_start"))) / F.lit(1e6)).alias("extent_s"))
    local_day = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(RAW_ZONE),
                                             F.col("first_ts").cast("timestamp_ntz")))
    return (spans.join(share, ["id", "session"], "left")
            .select("id", "session", "n_samples",
                    ((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1e6)).alias("duration_s"),
                    F.when(F.col("extent_s") > 0, F.col("ex_s") / F.col("extent_s"))
                    .otherwise(F.lit(0.0)).alias("exercise_share"),
                    local_day.alias("local_date")))
