"""Loading the tables of a data folder (``<folder>/<table>.parquet``).

The two stored tables are also found in a warehouse, as ingest writes it (``<warehouse>/imu`` and
``<warehouse>/segments``), so every job over stored tables takes either folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.constants import (
    IMU_COLUMNS, IMU_SCHEMA, RAW_ACC_SCHEMA, RAW_GYRO_SCHEMA, RAW_LABEL_SCHEMA, SEGMENT_COLUMNS,
    SEGMENT_SCHEMA,
)
from motionlake.session import configure
from motionlake.sources.raw import (
    read_raw_table, scan_accelerometer, scan_gyroscope, scan_labels, table_path,
)

ACC_TABLE = "accel_samples"
GYRO_TABLE = "gyro_samples"
LABEL_TABLE = "label_samples"
CODES_TABLE = "exercise_codes"
IMU_TABLE = "imu_store"
SEGMENT_TABLE = "segment_store"

#: The same two tables in a warehouse.
SAMPLES_DIR = "imu"
SEGMENTS_DIR = "segments"


def raw_acc(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_raw_table(spark, table_path(data_dir, ACC_TABLE), RAW_ACC_SCHEMA)


def raw_gyro(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_raw_table(spark, table_path(data_dir, GYRO_TABLE), RAW_GYRO_SCHEMA)


def raw_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_raw_table(spark, table_path(data_dir, LABEL_TABLE), RAW_LABEL_SCHEMA)


def acc_samples(spark: SparkSession, data_dir: str, keep_order: bool = True) -> DataFrame:
    return scan_accelerometer(raw_acc(spark, data_dir), keep_order=keep_order)


def gyro_samples(spark: SparkSession, data_dir: str, keep_order: bool = True) -> DataFrame:
    return scan_gyroscope(raw_gyro(spark, data_dir), keep_order=keep_order)


def label_rows(spark: SparkSession, data_dir: str, keep_order: bool = True) -> DataFrame:
    return scan_labels(raw_labels(spark, data_dir), keep_order=keep_order)


def exercise_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(data_dir, CODES_TABLE)).select(
        F.col("exercise_id").cast("int"), F.col("exercise_name").cast("string"))


def _stored(spark: SparkSession, folder: str, names: tuple[str, str], schema) -> DataFrame:
    """A stored table of ``folder``, which is a data folder or a warehouse that ingest wrote."""
    configure(spark)
    flat, partitioned = names
    try:
        return spark.read.schema(schema).parquet(table_path(folder, flat))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{partitioned}")


def imu_store(spark: SparkSession, folder: str) -> DataFrame:
    """The stored samples of a data folder or of a warehouse, with their declared types."""
    return _stored(spark, folder, (IMU_TABLE, SAMPLES_DIR), IMU_SCHEMA).select(*IMU_COLUMNS)


def segment_store(spark: SparkSession, folder: str) -> DataFrame:
    """The stored label segments, like :func:`imu_store`."""
    return _stored(spark, folder, (SEGMENT_TABLE, SEGMENTS_DIR), SEGMENT_SCHEMA).select(*SEGMENT_COLUMNS)
