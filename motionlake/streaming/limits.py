"""Continuous limit checks.

Both queries are stateless filters, so each micro-batch is checked on its
own and appended to a Parquet file sink. The sink and the checkpoint commit
together, so a restart resumes after the last committed batch: no alert is
lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.constants import ACC_LIMIT, GYRO_LIMIT, IMU_SCHEMA, RAW_ACC_SCHEMA, RAW_GYRO_SCHEMA
from motionlake.functions.paths import subject_id
from motionlake.functions.peaks import axis_peak
from motionlake.functions.timestamps import instant_of_wall, with_wall_clock
from motionlake.operators.quality import limit_violations
from motionlake.session import shared_dir
from motionlake.streaming.sources import table_stream

LIMITS_SCHEMA = "subject_id STRING, ts TIMESTAMP, acc_max FLOAT, gyro_max FLOAT"
ALERTS_SCHEMA = "id STRING, ts TIMESTAMP, sensor STRING, peak DOUBLE"


def run_to_end(df: DataFrame, out: str, checkpoint: str) -> None:
    """Process everything available now into a Parquet sink, then stop. An empty stream leaves
    an empty table."""
    df.sparkSession.createDataFrame([], df.schema).write.mode("ignore").parquet(out)
    query = (df.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def saturation_alerts(acc_raw: DataFrame, gyro_raw: DataFrame) -> DataFrame:
    """One alert per raw reading whose largest absolute axis exceeds its sensor's limit
    (double precision, strictly; NaN exceeds, NULL axes are ignored)."""
    def alerts(raw: DataFrame, axes: list[str], sensor: str, limit: float) -> DataFrame:
        peak = axis_peak(*[F.col(a) for a in axes])
        return (with_wall_clock(raw)
                .select(subject_id(F.col("file_path")).alias("id"), instant_of_wall().alias("ts"),
                        F.lit(sensor).alias("sensor"), peak.alias("peak"))
                .where(F.col("peak") > F.lit(limit)))
    return (alerts(acc_raw, ["Accelerometer_X", "Accelerometer_Y", "Accelerometer_Z"], "acc", ACC_LIMIT)
            .unionByName(alerts(gyro_raw, ["Gyroscope_X", "Gyroscope_Y", "Gyroscope_Z"], "gyro", GYRO_LIMIT)))


def stream_check_physical_limits(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Check stored samples against the physical limits as they are written; returns all
    violations found so far (order free)."""
    work = work_dir or shared_dir(spark, "stream-limits")
    samples = table_stream(spark, data_dir, "imu_store", IMU_SCHEMA)
    run_to_end(limit_violations(samples), f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(LIMITS_SCHEMA).parquet(f"{work}/out")


def stream_saturation_alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Alert rows for raw sensor readings beyond the physical limits, as readings arrive."""
    work = work_dir or shared_dir(spark, "stream-alerts")
    acc = table_stream(spark, data_dir, "accel_samples", RAW_ACC_SCHEMA)
    gyro = table_stream(spark, data_dir, "gyro_samples", RAW_GYRO_SCHEMA)
    run_to_end(saturation_alerts(acc, gyro), f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(ALERTS_SCHEMA).parquet(f"{work}/out")
