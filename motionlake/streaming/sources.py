"""Streaming readers for raw and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionlake.session import configure
from motionlake.sources.raw import order_column


def table_stream(spark: SparkSession, folder: str, table: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder`` as they arrive.

    The table is ``<table>.parquet``, a file or a folder of part files. Rows carry their place in the table, so that its order does not depend
    on when a file arrives.
    """
    configure(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream takes a single file only through a pattern; this one matches the exact name alone.
    return reader.parquet(f"{folder.rstrip('/')}/{table}.parque[t]").select("*", order_column())
