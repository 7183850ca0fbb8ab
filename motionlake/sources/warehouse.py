"""The two stored tables: aligned samples and label segments.

Both are Parquet datasets partitioned by ``session`` and ``id``. Within a
partition, files hold contiguous time ranges sorted by time, so a lookup for
one subject reads only that subject's folders and can skip row groups by
their min/max statistics. Reads always declare the schema: partition
discovery would otherwise turn the id ``001003`` into the integer 1003.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motionlake.constants import IMU_COLUMNS, IMU_SCHEMA, SEGMENT_COLUMNS, SEGMENT_SCHEMA
from motionlake.operators.joins import computed_once, join_per_key

#: Time span of one write bucket: 2^20 ticks of 10 ms, about 2.9 hours. Rows of
#: one (session, id, bucket) are written by one task, so a long recording is
#: written by many tasks in parallel, each producing a time-ordered file.
WRITE_BUCKET_US = (1 << 20) * 10_000

PARTITION_COLS = ("session", "id")


def _not_null(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Reject NULL keys with an error instead of storing them."""
    checked = []
    for name in df.columns:
        c = F.col(name)
        if name in columns:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"{table}: NULL {name}"))).otherwise(c).alias(name)
        checked.append(c)
    return df.select(*checked)


def conform_samples(df: DataFrame) -> DataFrame:
    """Give samples the stored schema: text id and session, instant, six 32-bit channels.

    NULL id, session or ts is an error; channels are narrowed to the nearest
    float, NULL and NaN kept.
    """
    out = df.select(
        F.col("id").cast("string").alias("id"),
        F.col("session").cast("string").alias("session"),
        F.col("ts").cast("timestamp").alias("ts"),
        *[F.col(c).cast("float").alias(c) for c in IMU_COLUMNS[3:]],
    )
    return _not_null(out, ["id", "session", "ts"], "samples")


def conform_segments(df: DataFrame) -> DataFrame:
    out = df.select(
        F.col("id").cast("string").alias("id"),
        F.col("session").cast("string").alias("session"),
        F.col("ts_start").cast("timestamp").alias("ts_start"),
        F.col("ts_end").cast("timestamp").alias("ts_end"),
        F.col("exercise_id").cast("int").alias("exercise_id"),
    )
    return _not_null(out, ["id", "session", "ts_start", "ts_end"], "segments")


def _write(df: DataFrame, path: str, time_col: str, mode: str) -> None:
    bucket = F.floor(F.unix_micros(F.col(time_col)) / F.lit(WRITE_BUCKET_US))
    # Named in number, the tasks stay apart: joined by size, one task would create the small files of
    # all subjects one after another.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(tasks, *PARTITION_COLS, bucket)
       .sortWithinPartitions(*PARTITION_COLS, time_col)
       .write.mode(mode)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*PARTITION_COLS)
       .parquet(path))


def write_samples(df: DataFrame, path: str, mode: str = "append") -> None:
    """Store samples; creates the table if absent.

    ``mode='append'`` adds rows (a rerun duplicates them); ``mode='overwrite'``
    replaces only the (session, id) partitions present in ``df``.
    """
    _write(conform_samples(df), path, "ts", mode)


def write_segments(df: DataFrame, path: str, mode: str = "append") -> None:
    """Store label segments, with the same layout and modes as :func:`write_samples`."""
    _write(conform_segments(df), path, "ts_start", mode)


def replace_samples(df: DataFrame, subjects: DataFrame, path: str) -> None:
    """Store samples so that each of ``subjects`` (id) has these rows and no others.

    Overwriting passes over sessions that have no rows any more. Their old files are still there
    afterwards, and an empty partition takes their place.
    """
    spark = df.sparkSession

    def files() -> DataFrame:
        stored = spark.read.schema(IMU_SCHEMA).parquet(path).select("id", F.col("_metadata.file_path").alias("file")).distinct()
        return join_per_key(stored, subjects, "id", "left_semi").select("file")

    before = computed_once(files())
    write_samples(df, path, "overwrite")
    values = [f for f in IMU_SCHEMA.fields if f.name not in PARTITION_COLS]
    left = files().join(before, "file").select(F.regexp_extract("file", "^(.*)/", 1).alias("folder")).distinct()
    for row in left.collect():  # hardly ever any
        (spark.createDataFrame([], T.StructType(values)).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").parquet(row["folder"]))


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored sample table with its declared types."""
    return spark.read.schema(IMU_SCHEMA).parquet(path).select(*IMU_COLUMNS)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENT_SCHEMA).parquet(path).select(*SEGMENT_COLUMNS)


def lookup_subject_range(samples: DataFrame, subject: str, start, end,
                         session: str | None = None) -> DataFrame:
    """Samples of one subject with start <= ts <= end (and one session if given).

    Against a stored table the subject and session filters prune partition
    folders and the time filter is pushed to the Parquet reader.
    """
    cond = (F.col("id") == F.lit(subject)) & F.col("ts").between(
        F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))
    if session is not None:
        cond = cond & (F.col("session") == F.lit(session))
    return samples.where(cond)
