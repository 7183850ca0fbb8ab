"""Incremental ingest and segmentation of raw files as they arrive.

Each micro-batch is handled in ``foreachBatch``:

1. its rows are staged under ``staged/batch=<id>`` with overwrite, so a
   batch replayed after a failure replaces its own earlier attempt;
2. the (session, id) groups it touches are recomputed from everything
   staged so far, and their partitions of the stored tables are replaced
   with dynamic partition overwrite.

Both steps are idempotent, so a restart from the checkpoint never loses or
duplicates rows, and rows that arrive late or out of time order simply
rewrite their session's output. Work per batch is limited to the subjects the
batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.constants import IMU_SCHEMA, RAW_ACC_SCHEMA, RAW_GYRO_SCHEMA, RAW_LABEL_SCHEMA, SEGMENT_SCHEMA
from motionlake.functions.paths import file_kind, subject_id
from motionlake.operators.joins import join_per_key
from motionlake.operators.segments import label_segments
from motionlake.plans.ingest import SAMPLES_DIR, SEGMENTS_DIR, ingest_frames, parse_recordings
from motionlake.session import shared_dir
from motionlake.sources import warehouse as wh
from motionlake.sources.raw import ORDER_COL, scan_labels
from motionlake.streaming.sources import table_stream

#: Staged raw rows: one wide schema for the three raw streams.
STAGED_SCHEMA = ("file_path STRING, Timestamp STRING, v1 DOUBLE, v2 DOUBLE, v3 DOUBLE, "
                 "_ord STRUCT<src: STRING, row: BIGINT>, batch BIGINT, subject STRING")


def _stage(batch: DataFrame, batch_id: int, staged: str) -> None:
    # Rows are sorted by subject for writing, so a task gets a bounded part of them, however large the files are.
    placed = batch.withColumn("subject", subject_id(F.col("file_path"))).hint("rebalance", "subject")
    placed.write.mode("overwrite").partitionBy("subject").parquet(f"{staged}/batch={batch_id}")


def _touched_rows(spark: SparkSession, staged: str, batch_id: int) -> DataFrame:
    """Everything staged so far of the subjects that a batch touches; other folders are not read."""
    rows = spark.read.schema(STAGED_SCHEMA).parquet(staged)
    touched = rows.where(F.col("batch") == batch_id).select("subject").distinct()
    return join_per_key(rows, touched, "subject", "left_semi").drop("batch", "subject")



def _raw_union(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = table_stream(spark, data_dir, "accel_samples", RAW_ACC_SCHEMA).select(
        "file_path", "Timestamp", F.col("Accelerometer_X").alias("v1"),
        F.col("Accelerometer_Y").alias("v2"), F.col("Accelerometer_Z").alias("v3"), ORDER_COL)
    gyro = table_stream(spark, data_dir, "gyro_samples", RAW_GYRO_SCHEMA).select(
        "file_path", "Timestamp", F.col("Gyroscope_X").alias("v1"),
        F.col("Gyroscope_Y").alias("v2"), F.col("Gyroscope_Z").alias("v3"), ORDER_COL)
    labels = table_stream(spark, data_dir, "label_samples", RAW_LABEL_SCHEMA).select(
        "file_path", "Timestamp", F.col("Exercise").alias("v1"),
        F.lit(None).cast("double").alias("v2"), F.lit(None).cast("double").alias("v3"), ORDER_COL)
    return acc.unionByName(gyro).unionByName(labels)


def _split(rows: DataFrame):
    kind = file_kind(F.col("file_path"))
    acc = rows.where(kind == "acc").select(
        "file_path", "Timestamp", F.col("v1").alias("Accelerometer_X"), F.col("v2").alias("Accelerometer_Y"),
        F.col("v3").alias("Accelerometer_Z"), ORDER_COL)
    gyro = rows.where(kind == "gyro").select(
        "file_path", "Timestamp", F.col("v1").alias("Gyroscope_X"), F.col("v2").alias("Gyroscope_Y"),
        F.col("v3").alias("Gyroscope_Z"), ORDER_COL)
    labels = rows.where(kind.isin("structured", "unstructured")).select(
        "file_path", "Timestamp", F.col("v1").alias("Exercise"), ORDER_COL)
    return acc, gyro, labels


def _run(query_df: DataFrame, handler, checkpoint: str) -> None:
    query = (query_df.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_ingest(spark: SparkSession, data_dir: str, warehouse: str, work: str) -> None:
    """Ingest raw files continuously into ``warehouse``; each batch re-ingests the subjects it
    touched from all rows staged so far."""
    staged = f"{work}/staged"
    spark.createDataFrame([], IMU_SCHEMA).write.mode("ignore").parquet(f"{warehouse}/{SAMPLES_DIR}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _stage(batch, batch_id, staged)
        rows = _touched_rows(spark, staged, batch_id)
        samples, segments = ingest_frames(parse_recordings(*_split(rows)))
        # A late first reading moves a subject's grid, and a short session can lose its only tick.
        subjects = rows.select(subject_id(F.col("file_path")).alias("id")).distinct()
        wh.replace_samples(samples, subjects, f"{warehouse}/{SAMPLES_DIR}")
        wh.write_segments(segments, f"{warehouse}/{SEGMENTS_DIR}", "overwrite")

    _run(_raw_union(spark, data_dir), handle, f"{work}/checkpoint")


def stream_ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw tables as streams; returns the stored sample table once all input is read."""
    work = shared_dir(spark, "stream-ingest")
    stream_ingest(spark, data_dir, f"{work}/warehouse", work)
    return wh.read_samples(spark, f"{work}/warehouse/{SAMPLES_DIR}")


def stream_segments(spark: SparkSession, data_dir: str, out: str, work: str) -> None:
    """Keep the stored segment table up to date while label rows arrive."""
    staged = f"{work}/staged"
    spark.createDataFrame([], SEGMENT_SCHEMA).write.mode("ignore").parquet(out)
    labels_stream = table_stream(spark, data_dir, "label_samples", RAW_LABEL_SCHEMA).select(
        "file_path", "Timestamp", F.col("Exercise").alias("v1"),
        F.lit(None).cast("double").alias("v2"), F.lit(None).cast("double").alias("v3"), ORDER_COL)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _stage(batch, batch_id, staged)
        rows = scan_labels(_touched_rows(spark, staged, batch_id).select(
            "file_path", "Timestamp", F.col("v1").alias("Exercise"), ORDER_COL), keep_order=True)
        wh.write_segments(label_segments(rows), out, "overwrite")

    _run(labels_stream, handle, f"{work}/checkpoint")


def stream_label_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label segments maintained from a label stream; returns the final segment table."""
    work = shared_dir(spark, "stream-segments")
    stream_segments(spark, data_dir, f"{work}/{SEGMENTS_DIR}", work)
    return wh.read_segments(spark, f"{work}/{SEGMENTS_DIR}")
