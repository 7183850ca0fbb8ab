"""Fixed parameters of the study and the warehouse layout."""

from pyspark.sql import types as T

#: Grid step of the aligned output: 100 Hz.
STEP_US = 10_000

#: Wall-clock zone of the raw timestamp text (US/Eastern rules).
RAW_ZONE = "America/New_York"

#: Timestamp text is cut to this many characters before parsing, so a seventh
#: fraction digit is dropped, never rounded.
TIMESTAMP_TEXT_LEN = 26

#: Accelerometer full scale, 8 g in m/s^2 (8 x 9.80665), compared as a 32-bit float.
ACC_LIMIT = 78.4532

#: Gyroscope limit in degrees per second; values equal to it pass.
GYRO_LIMIT = 2001.0

#: Session names, as the label folders name them.
STRUCTURED = "structured"
UNSTRUCTURED = "unstructured"
SESSIONS = (STRUCTURED, UNSTRUCTURED)

#: Folder prefixes of the raw files, relative to the raw root.
ACC_PREFIX = "acc/"
GYRO_PREFIX = "gyro/"
LABEL_PREFIX = "exercise_labels/"

#: Raw channel names and their short names.
ACC_AXES = {"Accelerometer_X": "ax", "Accelerometer_Y": "ay", "Accelerometer_Z": "az"}
GYRO_AXES = {"Gyroscope_X": "gx", "Gyroscope_Y": "gy", "Gyroscope_Z": "gz"}
ACC_CHANNELS = ("ax", "ay", "az")
GYRO_CHANNELS = ("gx", "gy", "gz")
CHANNELS = ACC_CHANNELS + GYRO_CHANNELS

#: Ticks per alignment chunk. Windows run per (subject, chunk), so one long
#: recording is spread over many tasks; values carried between chunks go
#: through a small per-chunk summary. 2^17 ticks is about 22 minutes at 100 Hz.
DEFAULT_CHUNK_TICKS = 1 << 17

#: Largest per-subject table (bounds, extents) that is broadcast; above this,
#: joins shuffle and adaptive execution splits skewed partitions.
MAX_BROADCAST_ROWS = 2_000_000

RAW_ACC_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("Timestamp", T.StringType()),
    T.StructField("Accelerometer_X", T.DoubleType()),
    T.StructField("Accelerometer_Y", T.DoubleType()),
    T.StructField("Accelerometer_Z", T.DoubleType()),
])

RAW_GYRO_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("Timestamp", T.StringType()),
    T.StructField("Gyroscope_X", T.DoubleType()),
    T.StructField("Gyroscope_Y", T.DoubleType()),
    T.StructField("Gyroscope_Z", T.DoubleType()),
])

RAW_LABEL_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("Timestamp", T.StringType()),
    T.StructField("Exercise", T.DoubleType()),
])

#: Stored sample table. Partition columns (session, id) come last on disk
#: but are declared here so reads never infer them (an id like 001003 would
#: otherwise come back as the integer 1003).
IMU_SCHEMA = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("session", T.StringType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("ax", T.FloatType()),
    T.StructField("ay", T.FloatType()),
    T.StructField("az", T.FloatType()),
    T.StructField("gx", T.FloatType()),
    T.StructField("gy", T.FloatType()),
    T.StructField("gz", T.FloatType()),
])

SEGMENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("session", T.StringType(), False),
    T.StructField("ts_start", T.TimestampType(), False),
    T.StructField("ts_end", T.TimestampType(), False),
    T.StructField("exercise_id", T.IntegerType()),
])

IMU_COLUMNS = [f.name for f in IMU_SCHEMA.fields]
SEGMENT_COLUMNS = [f.name for f in SEGMENT_SCHEMA.fields]
