"""Reader for a raw data set as it is delivered: a folder with one Parquet file per subject and stream.

The layout is ``acc/<P>-<id>_acc.parquet``, ``gyro/<P>-<id>_gyro.parquet`` and
``exercise_labels/<session>/<P>-<id>_labels.parquet``. Devices and annotators write the same column
with different types (exercise codes occur as integers and as floating numbers), and one Parquet
scan cannot mix those. So tasks first read the files' footers, and files with equal types are then
scanned together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.constants import ACC_AXES, GYRO_AXES
from motionlake.functions.paths import subject_id
from motionlake.sources.raw import order_column

#: Value columns of each stream; every file has ``Timestamp`` too.
STREAM_COLUMNS = {"acc": tuple(ACC_AXES), "gyro": tuple(GYRO_AXES), "exercise_labels": ("Exercise",)}

#: The end of a file's path that tells its stream, session and subject.
RELATIVE_PATH = r"((?:acc|gyro)/[^/]+|exercise_labels/[^/]+/[^/]+)$"


class RawFolderError(Exception):
    """A raw file lacks a column that its stream must have."""


def _column_types(path: str) -> dict[str, str]:
    """Column names and types from a Parquet file's footer; no rows are read."""
    if path.startswith("file:"):
        schema = pq.read_schema("/" + path[len("file:"):].lstrip("/"))
    else:
        filesystem, inner = FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
        schema = pq.read_schema(inner, filesystem=filesystem)
    return {field.name: str(field.type) for field in schema}


def list_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, file_path) of the raw files under ``root``; ``file_path`` is relative to it. Files
    without rows are listed too, and files elsewhere in the folder are not."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet").load(root).select("path"))
    return (listed.select("path", F.regexp_extract("path", RELATIVE_PATH, 1).alias("file_path"))
            .where(F.col("file_path") != ""))


def group_by_types(files: DataFrame) -> dict[str, list[tuple[dict[str, str], list[str]]]]:
    """Per stream: (column types, paths) of the files that can be scanned together.

    The path lists have one entry per file, as Spark's own listing of a scan has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = []
            for path, stream in zip(batch.column("path").to_pylist(), batch.column("stream").to_pylist()):
                found = _column_types(path)
                wanted = ("Timestamp", *STREAM_COLUMNS[stream])
                types.append([(c, found[c]) for c in wanted if c in found])
            yield pa.record_batch([batch.column("path"), batch.column("stream"),
                                   pa.array(types, pa.map_(pa.string(), pa.string()))], ["path", "stream", "types"])

    staged = files.select("path", F.split_part("file_path", F.lit("/"), F.lit(1)).alias("stream"))
    typed = staged.mapInArrow(run, "path string, stream string, types map<string,string>")
    groups = (typed.groupBy("stream", F.array_sort(F.map_entries("types")).alias("types"))
              .agg(F.sort_array(F.collect_list("path")).alias("paths")))
    out: dict[str, list[tuple[dict[str, str], list[str]]]] = {stream: [] for stream in STREAM_COLUMNS}
    for row in groups.collect():
        out[row["stream"]].append(({t["key"]: t["value"] for t in row["types"]}, row["paths"]))
    return out


def read_stream(spark: SparkSession, stream: str, groups: Sequence[tuple[dict[str, str], list[str]]]) -> DataFrame:
    """(file_path, Timestamp, value columns as DOUBLE, table order) of one stream's files."""
    columns = STREAM_COLUMNS[stream]
    out = None
    for types, paths in groups:
        missing = {"Timestamp", *columns} - types.keys()
        if missing:
            raise RawFolderError(f"{len(paths)} {stream} files lack {sorted(missing)}, first {paths[0]}")
        part = spark.read.parquet(*paths).select(
            F.regexp_extract(F.col("_metadata.file_path"), RELATIVE_PATH, 1).alias("file_path"),
            F.col("Timestamp").cast("string").alias("Timestamp"),
            *[F.col(c).cast("double").alias(c) for c in columns], order_column())
        out = part if out is None else out.unionByName(part)
    if out is None:
        values = "".join(f", {c} DOUBLE" for c in columns)
        return spark.createDataFrame([], f"file_path STRING, Timestamp STRING{values}, _ord STRUCT<src: STRING, row: BIGINT>")
    return out


def read_raw_folder(spark: SparkSession, root: str, subject: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(files, accelerometer rows, gyroscope rows, label rows) of a delivered folder.

    With ``subject``, only that subject's files are opened.
    """
    files = list_raw_files(spark, root)
    if subject is not None:
        files = files.where(subject_id(F.col("file_path")) == F.lit(subject))
    groups = group_by_types(files)
    return (files, *(read_stream(spark, stream, groups[stream]) for stream in STREAM_COLUMNS))
