"""Jobs over the raw recordings before alignment: scans, discovery and input checks.

Each job takes a Spark session and a data folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlake.constants import ACC_AXES, ACC_LIMIT, GYRO_AXES, GYRO_LIMIT, STEP_US
from motionlake.functions.paths import file_kind, subject_id
from motionlake.functions.timestamps import (
    WALL_COL, dst_problem, instant_of_wall, timestamp_form, wall_clock, with_wall_clock,
)
from motionlake.operators.joins import computed_once, join_per_key
from motionlake.plans import tables
from motionlake.session import shared_dir, stored
from motionlake.sources import raw as raw_src


def scan_timestamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accelerometer table with its Timestamp text replaced by the parsed UTC instant."""
    return raw_src.scan_timestamped(tables.raw_acc(spark, data_dir).drop(raw_src.ORDER_COL))


def scan_accelerometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accelerometer samples as (id, ts, ax, ay, az)."""
    return tables.acc_samples(spark, data_dir, keep_order=False)


def scan_gyroscope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gyroscope samples as (id, ts, gx, gy, gz)."""
    return tables.gyro_samples(spark, data_dir, keep_order=False)


def scan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tick labels as (id, session, ts, exercise_id)."""
    return tables.label_rows(spark, data_dir, keep_order=False)


def discover_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects that have an accelerometer file."""
    return raw_src.discover_subjects(tables.raw_acc(spark, data_dir).select("file_path"))


def discover_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, session) pairs that have a label file."""
    return raw_src.discover_sessions(tables.raw_labels(spark, data_dir).select("file_path"))


def _all_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_path, Timestamp) of the three raw tables."""
    frames = [tables.raw_acc(spark, data_dir), tables.raw_gyro(spark, data_dir),
              tables.raw_labels(spark, data_dir)]
    out = frames[0].select("file_path", "Timestamp")
    for f in frames[1:]:
        out = out.unionByName(f.select("file_path", "Timestamp"))
    return out


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw timestamp text with its UTC instant; fails on bad or DST-unsafe text."""
    texts = _all_texts(spark, data_dir).select("Timestamp").distinct()
    return with_wall_clock(texts).select("Timestamp", instant_of_wall("Timestamp").alias("ts"))


def timestamp_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_path, form, n_rows): which text forms each raw file uses."""
    return (_all_texts(spark, data_dir)
            .groupBy("file_path", timestamp_form(F.col("Timestamp")).alias("form"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def daylight_saving_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw texts whose wall time does not exist or is ambiguous under US/Eastern rules."""
    counts = _all_texts(spark, data_dir).groupBy("Timestamp").agg(F.count(F.lit(1)).alias("n_rows"))
    problem = dst_problem(F.col(WALL_COL))
    return (with_wall_clock(counts).select("Timestamp", problem.alias("problem"), "n_rows")
            .where(F.col("problem").isNotNull()))


def raw_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject seen in any raw file: which of its four raw files exist, and whether it
    can be ingested (both sensors and at least one label file)."""
    # Listed first: the optimizer would drop the distinct and examine the path of every row.
    return file_inventory(computed_once(_all_texts(spark, data_dir).select("file_path").distinct()))


def file_inventory(files: DataFrame) -> DataFrame:
    """:func:`raw_inventory` for a list of files, given by their relative ``file_path``."""
    kind = file_kind(F.col("file_path"))
    flags = (files.groupBy(subject_id(F.col("file_path")).alias("id"))
             .agg(*[F.coalesce(F.max(kind == k), F.lit(False)).alias(f"has_{k}")
                    for k in ("acc", "gyro", "structured", "unstructured")]))
    ingestable = F.col("has_acc") & F.col("has_gyro") & (F.col("has_structured") | F.col("has_unstructured"))
    return flags.withColumn("ingestable", ingestable)


def _sensor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw sensor tables as (file_path, Timestamp, sensor, x, y, z) and the table order."""
    acc = tables.raw_acc(spark, data_dir).select(
        "file_path", "Timestamp", F.lit("acc").alias("sensor"),
        *[F.col(c).alias(a) for c, a in zip(ACC_AXES, "xyz")], raw_src.ORDER_COL)
    gyro = tables.raw_gyro(spark, data_dir).select(
        "file_path", "Timestamp", F.lit("gyro").alias("sensor"),
        *[F.col(c).alias(a) for c, a in zip(GYRO_AXES, "xyz")], raw_src.ORDER_COL)
    return acc.unionByName(gyro)


def _value_key():
    """A comparable key of the three axes in which NULL equals NULL and NaN equals NaN."""
    return F.struct(*[F.struct(F.col(a).isNull().alias("n"), F.coalesce(F.col(a), F.lit(0.0)).alias("v"))
                      for a in "xyz"])


def quarantine_reasons(rows: DataFrame) -> DataFrame:
    """One row per (raw row, reason that applies): bad_time, missing_axis, over_limit,
    conflicting_repeat. Input: (file_path, Timestamp, sensor, x, y, z)."""
    wall = wall_clock(F.col("Timestamp"))
    limit = F.when(F.col("sensor") == "acc", F.lit(ACC_LIMIT)).otherwise(F.lit(GYRO_LIMIT))
    axes = [F.col(a) for a in "xyz"]
    missing = F.lit(False)
    over = F.lit(False)
    for a in axes:
        missing = missing | a.isNull() | F.isnan(a)
        over = over | F.coalesce(F.abs(a) > limit, F.lit(False))
    # Rows without a valid time repeat nothing: each is its own group, however many a file has.
    w = Window.partitionBy("file_path", "_wall", "_alone")
    staged = rows.withColumn("_wall", wall).withColumn("_key", _value_key())
    staged = staged.withColumn("_alone", F.when(F.col("_wall").isNull(), F.monotonically_increasing_id()))
    conflict = (F.col("_wall").isNotNull()
                & (F.min("_key").over(w) != F.max("_key").over(w)))
    reasons = F.array(
        F.when(F.col("_wall").isNull(), F.lit("bad_time")),
        F.when(missing, F.lit("missing_axis")),
        F.when(over, F.lit("over_limit")),
        F.when(conflict, F.lit("conflicting_repeat")))
    return staged.select(*rows.columns,
                         F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))


def raw_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split raw sensor rows into clean input and quarantined rows with reasons.

    Rows with no reason are written to ``<out>/clean`` as raw sensor tables, in table order, so that
    every job over raw recordings takes that folder. Rows with reasons go to ``<out>/quarantine``,
    which is returned.
    """
    out = out_dir or shared_dir(spark, "quarantine")
    flagged = stored(quarantine_reasons(_sensor_rows(spark, data_dir)), "flagged-readings")
    for sensor, axes, table in (("acc", ACC_AXES, tables.ACC_TABLE), ("gyro", GYRO_AXES, tables.GYRO_TABLE)):
        clean = flagged.where((F.size("reasons") == 0) & (F.col("sensor") == sensor))
        (clean.repartitionByRange(raw_src.ORDER_COL).sortWithinPartitions(raw_src.ORDER_COL)
         .select("file_path", "Timestamp", *[F.col(a).alias(c) for c, a in zip(axes, "xyz")])
         .write.mode("append").parquet(raw_src.table_path(f"{out}/clean", table)))
    (flagged.select("file_path", "Timestamp", "sensor", F.explode("reasons").alias("reason"))
     .write.mode("append").parquet(f"{out}/quarantine"))
    return spark.read.schema("file_path STRING, Timestamp STRING, sensor STRING, reason STRING") \
        .parquet(f"{out}/quarantine")


def device_sample_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw sensor file: rows, distinct instants, span, effective rate and on-grid share."""
    acc = tables.raw_acc(spark, data_dir).select("file_path", "Timestamp")
    gyro = tables.raw_gyro(spark, data_dir).select("file_path", "Timestamp")
    times = with_wall_clock(acc.unionByName(gyro)).select("file_path", instant_of_wall("Timestamp").alias("ts"))
    # Hardly any time repeats, so readings are not grouped before the shuffle, which would only fill memory.
    distinct = times.repartition("file_path", "ts").groupBy("file_path", "ts").agg(F.count(F.lit(1)).alias("n"))
    # Times of one phase are whole ticks apart. The phase with the file's first time is its grid.
    phases = (distinct.groupBy("file_path", F.pmod(F.unix_micros("ts"), F.lit(STEP_US)).alias("phase"))
              .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_times"),
                   F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    grid = F.min(F.when(F.col("first_ts").isNotNull(), F.struct("first_ts", "n_times")))
    per_file = (phases.groupBy("file_path")
                .agg(grid["n_times"].alias("n_on_grid"), F.sum("n_rows").alias("n_rows"), F.sum("n_times").alias("n_times"),
                     F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))
    span_s = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1e6)
    return per_file.select(
        "file_path", F.col("n_rows").cast("long").alias("n_rows"), "n_times", "first_ts", "last_ts",
        F.when(span_s > 0, (F.col("n_times") - 1) / span_s).alias("rate_hz"),
        (F.coalesce(F.col("n_on_grid"), F.lit(0)) / F.col("n_times")).alias("on_grid_share"))


def duplicate_sample_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, sensor, ts) repeated in the raw sensor rows, and whether the repeats disagree."""
    acc = tables.acc_samples(spark, data_dir, keep_order=False).select(
        "id", "ts", F.lit("acc").alias("sensor"), F.col("ax").alias("x"), F.col("ay").alias("y"),
        F.col("az").alias("z"))
    gyro = tables.gyro_samples(spark, data_dir, keep_order=False).select(
        "id", "ts", F.lit("gyro").alias("sensor"), F.col("gx").alias("x"), F.col("gy").alias("y"),
        F.col("gz").alias("z"))
    rows = acc.unionByName(gyro).withColumn("_key", _value_key())
    return (rows.groupBy("id", "sensor", "ts")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("_key").alias("lo"), F.max("_key").alias("hi"))
            .where(F.col("n_rows") > 1)
            .select("id", "sensor", "ts", "n_rows", (F.col("lo") != F.col("hi")).alias("conflicting")))


def unknown_exercise_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label codes the exercise dictionary does not name, per (id, session, code)."""
    labels = tables.label_rows(spark, data_dir, keep_order=False).where(F.col("exercise_id").isNotNull())
    codes = tables.exercise_codes(spark, data_dir).select("exercise_id")
    unknown = join_per_key(labels, codes, "exercise_id", "left_anti")
    return (unknown.groupBy("id", "session", "exercise_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts")))



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables registered as views under their
# table names. Tests compare the jobs above with these statements.

#: Subject id from a raw file path: file name up to its first '_', then its second '-' field.
SUBJECT_OF_PATH_SQL = "split_part(split_part(regexp_extract(file_path, '[^/]*$'), '_', 1), '-', 2)"

#: Raw timestamp text (first 26 characters) read as US/Eastern wall clock.
INSTANT_OF_TEXT_SQL = ("timezone('America/New_York', "
                       "CAST(replace(substr(\"Timestamp\", 1, 26), 'T', ' ') AS TIMESTAMP))")

ACCELEROMETER_SAMPLES_SQL = f"""
SELECT {SUBJECT_OF_PATH_SQL} AS id, {INSTANT_OF_TEXT_SQL} AS ts,
       Accelerometer_X AS ax, Accelerometer_Y AS ay, Accelerometer_Z AS az
FROM accel_samples
"""

GYROSCOPE_SAMPLES_SQL = f"""
SELECT {SUBJECT_OF_PATH_SQL} AS id, {INSTANT_OF_TEXT_SQL} AS ts,
       Gyroscope_X AS gx, Gyroscope_Y AS gy, Gyroscope_Z AS gz
FROM gyro_samples
"""

LABEL_ROWS_SQL = f"""
SELECT {SUBJECT_OF_PATH_SQL} AS id, string_split(file_path, '/')[-2] AS session,
       {INSTANT_OF_TEXT_SQL} AS ts,
       CASE WHEN Exercise IS NULL OR isnan(Exercise) THEN NULL ELSE CAST(Exercise AS INTEGER) END AS exercise_id
FROM label_samples
"""

SUBJECTS_WITH_ACCELEROMETER_SQL = f"""
SELECT DISTINCT {SUBJECT_OF_PATH_SQL} AS id FROM accel_samples WHERE file_path LIKE 'acc/%'
"""

SESSIONS_WITH_LABELS_SQL = f"""
SELECT DISTINCT {SUBJECT_OF_PATH_SQL} AS id, string_split(file_path, '/')[-2] AS session FROM label_samples
"""

TIMESTAMP_FORM_COUNTS_SQL = """
WITH t AS (
  SELECT file_path, "Timestamp" AS x FROM accel_samples
  UNION ALL SELECT file_path, "Timestamp" FROM gyro_samples
  UNION ALL SELECT file_path, "Timestamp" FROM label_samples
)
SELECT file_path,
       CASE WHEN regexp_full_match(x, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}\\.\\d{3}') THEN 'ms'
            WHEN regexp_full_match(x, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}\\.\\d{6}') THEN 'us'
            WHEN regexp_full_match(x, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{7}') THEN 'us7'
            ELSE 'other' END AS form,
       COUNT(*) AS n_rows
FROM t GROUP BY 1, 2
"""

RAW_FILE_INVENTORY_SQL = f"""
WITH f AS (
  SELECT file_path FROM accel_samples UNION SELECT file_path FROM gyro_samples
  UNION SELECT file_path FROM label_samples
), k AS (
  SELECT {SUBJECT_OF_PATH_SQL} AS id,
         bool_or(file_path LIKE 'acc/%') AS has_acc,
         bool_or(file_path LIKE 'gyro/%') AS has_gyro,
         bool_or(file_path LIKE 'exercise_labels/%' AND string_split(file_path, '/')[-2] = 'structured') AS has_structured,
         bool_or(file_path LIKE 'exercise_labels/%' AND string_split(file_path, '/')[-2] = 'unstructured') AS has_unstructured
  FROM f GROUP BY 1
)
SELECT *, has_acc AND has_gyro AND (has_structured OR has_unstructured) AS ingestable FROM k
"""

UNKNOWN_CODES_SQL = f"""
WITH l AS ({LABEL_ROWS_SQL})
SELECT id, session, exercise_id, COUNT(*) AS n_rows, MIN(ts) AS first_ts
FROM l WHERE exercise_id IS NOT NULL
  AND exercise_id NOT IN (SELECT exercise_id FROM exercise_codes)
GROUP BY 1, 2, 3
"""
