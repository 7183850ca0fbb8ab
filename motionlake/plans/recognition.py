"""Exercise recognition jobs over the raw recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.constants import DEFAULT_CHUNK_TICKS
from motionlake.ml import recognize
from motionlake.operators import align
from motionlake.operators.segments import annotate_samples, label_segments, segments_and_extents
from motionlake.plans import ingest
from motionlake.session import checkpoint_dir


def labelled_samples(spark: SparkSession, data_dir: str,
                     chunk_ticks: int = DEFAULT_CHUNK_TICKS, distinct: bool = False) -> DataFrame:
    """The samples ingest would store (aligned, session-clipped), each tagged with the
    exercise of its label segment (NULL for rest); with ``distinct``, equal ones once."""
    samples, segments = ingest.ingest_frames(ingest.raw_inputs(spark, data_dir, None), chunk_ticks)
    return annotate_samples(samples, segments, distinct=distinct)


def recognition_features(spark: SparkSession, data_dir: str,
                         window_us: int = recognize.WINDOW_US) -> DataFrame:
    """Window features of the labelled samples, materialized in the shared checkpoint
    folder so that every training fold reads them without recomputing the alignment."""
    checkpoint_dir(spark)
    return recognize.window_features(labelled_samples(spark, data_dir), window_us).checkpoint(eager=True)


def recognize_exercises(spark: SparkSession, data_dir: str, folds: int = recognize.FOLDS) -> DataFrame:
    """Held-out exercise predictions for every motion window of the raw cohort."""
    return recognize.held_out_predictions(recognition_features(spark, data_dir), folds)


def recognition_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exercise (NULL = rest): windows, correct held-out predictions and recall."""
    return recognize.recognition_scores(recognize_exercises(spark, data_dir))


#: Marks the parts of recordings that nobody labelled, in the place of a session name.
UNLABELLED = "unlabelled-"


def recognize_unlabelled(spark: SparkSession, data_dir: str, chunk_ticks: int = DEFAULT_CHUNK_TICKS) -> DataFrame:
    """(id, stretch_start, ts_start, ts_end, exercise_id): a predicted timeline of all unlabelled motion.

    A stretch is a run of aligned ticks outside every labelled session of its subject. Its 2 s windows are
    predicted by a forest trained on all labelled sessions, and windows with the same code become one
    segment. Segments tile their stretch; a NULL code is rest.

    Labelled sessions and stretches together cover each recording, so one alignment serves both.
    """
    acc, gyro, labels, bounds = ingest.raw_inputs(spark, data_dir, None)
    segments, extents = segments_and_extents(labels)
    stretches = align.uncovered_stretches(extents, bounds)
    named = stretches.select("id", F.concat(F.lit(UNLABELLED), F.unix_micros("ts_start")).alias("session"), "ts_start", "ts_end")
    rows = align.grid_rows(acc, gyro, chunk_ticks, bounds)
    samples = align.clip_rows(rows, extents.unionByName(named), bounds, "fill", chunk_ticks)
    checkpoint_dir(spark)
    windows = recognize.window_features(annotate_samples(samples, segments)).checkpoint()

    unlabelled = F.col("session").startswith(UNLABELLED)
    predicted = recognize.predict_windows(windows.where(~unlabelled), windows.where(unlabelled))
    # A window's code holds from its first to its last tick; runs of equal codes are the timeline.
    ticks = predicted.select("id", "session", F.explode(F.array("first_ts", "last_ts")).alias("ts"), F.col("predicted_id").alias("exercise_id"))
    start = F.timestamp_micros(F.substring_index("session", "-", -1).cast("long"))
    return label_segments(ticks).select("id", start.alias("stretch_start"), "ts_start", "ts_end", "exercise_id")
