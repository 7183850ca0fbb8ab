"""Readers for raw sensor and label recordings.

A raw data set is a folder of small Parquet files, one per subject and stream
(``acc/``, ``gyro/``, ``exercise_labels/<session>/``), which
:mod:`motionlake.sources.raw_folder` reads. :func:`read_raw_table` here reads a
flattened table, in which every row already carries the relative ``file_path``
it came from.

Both keep a hidden ``_ord`` column, the row's position in table order
(the name of the source file, the row index within it), which decides which
row wins when a subject repeats a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.constants import ACC_AXES, GYRO_AXES, RAW_ZONE
from motionlake.functions.codes import exercise_code
from motionlake.functions.paths import parent_folder, subject_id
from motionlake.functions.timestamps import instant_of_wall, with_wall_clock

ORDER_COL = "_ord"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def order_column() -> Column:
    # Part files of a table are read in any order, but their names tell their place.
    return F.struct(F.col("_metadata.file_name").alias("src"),
                    F.col("_metadata.row_index").alias("row")).alias(ORDER_COL)


def read_raw_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a flattened raw table (rows carry ``file_path``) and tag table order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select("*", order_column())


def with_order(df: DataFrame) -> DataFrame:
    """Ensure a table-order column exists (row position for in-memory inputs)."""
    if ORDER_COL in df.columns:
        return df
    return df.withColumn(ORDER_COL, F.struct(F.lit("").alias("src"),
                                             F.monotonically_increasing_id().alias("row")))


def scan_timestamped(raw: DataFrame, zone: str = RAW_ZONE) -> DataFrame:
    """Replace ``Timestamp`` text by the parsed UTC instant ``ts``; other columns stay.

    A table without ``Timestamp`` passes unchanged.
    """
    if "Timestamp" not in raw.columns:
        return raw
    cols = [instant_of_wall("Timestamp", zone).alias("ts") if c == "Timestamp" else F.col(c)
            for c in raw.columns]
    return with_wall_clock(raw).select(*cols)


def _scan_sensor(raw: DataFrame, axes: dict[str, str], zone: str, keep_order: bool) -> DataFrame:
    cols = [subject_id(F.col("file_path")).alias("id"), instant_of_wall("Timestamp", zone).alias("ts")]
    cols += [F.col(src).alias(dst) for src, dst in axes.items()]
    if keep_order:
        cols.append(F.col(ORDER_COL))
    src = with_order(raw) if keep_order else raw
    return with_wall_clock(src).select(*cols)


def scan_accelerometer(raw_acc: DataFrame, zone: str = RAW_ZONE, keep_order: bool = False) -> DataFrame:
    """Accelerometer rows as (id, ts, ax, ay, az); repeats, NULL and NaN kept."""
    return _scan_sensor(raw_acc, ACC_AXES, zone, keep_order)


def scan_gyroscope(raw_gyro: DataFrame, zone: str = RAW_ZONE, keep_order: bool = False) -> DataFrame:
    """Gyroscope rows as (id, ts, gx, gy, gz)."""
    return _scan_sensor(raw_gyro, GYRO_AXES, zone, keep_order)


def first_and_last_times(raw: DataFrame, zone: str = RAW_ZONE) -> DataFrame:
    """(id, ts): the first and last time of every raw file, found without parsing its other rows.

    Texts with the same separator sort like the times they stand for.
    """
    ends = raw.groupBy("file_path", F.substring("Timestamp", 11, 1)).agg(F.min("Timestamp").alias("first"), F.max("Timestamp").alias("last"))
    texts = ends.select("file_path", F.explode(F.array("first", "last")).alias("Timestamp"))
    return with_wall_clock(texts).select(subject_id(F.col("file_path")).alias("id"), instant_of_wall("Timestamp", zone).alias("ts"))


def scan_labels(raw_labels: DataFrame, zone: str = RAW_ZONE, keep_order: bool = False) -> DataFrame:
    """Per-tick labels as (id, session, ts, exercise_id).

    The session is the folder directly above the file; NULL and NaN codes are
    rest (NULL); a fractional code is an error.
    """
    src = with_wall_clock(with_order(raw_labels) if keep_order else raw_labels)
    cols = [subject_id(F.col("file_path")).alias("id"),
            parent_folder(F.col("file_path")).alias("session"),
            instant_of_wall("Timestamp", zone).alias("ts"),
            exercise_code(F.col("Exercise")).alias("exercise_id")]
    if keep_order:
        cols.append(F.col(ORDER_COL))
    return src.select(*cols)


def discover_subjects(raw_acc: DataFrame) -> DataFrame:
    """Subjects that have an accelerometer file (paths under 'acc/')."""
    return (raw_acc.where(F.col("file_path").startswith("acc/"))
            .select(subject_id(F.col("file_path")).alias("id"))
            .distinct())


def discover_sessions(raw_labels: DataFrame) -> DataFrame:
    """(id, session) pairs that have a label file; the folder name is taken whole."""
    return (raw_labels.select(subject_id(F.col("file_path")).alias("id"),
                              parent_folder(F.col("file_path")).alias("session"))
            .distinct())
