"""Spark session settings and the shared working folder.

All instants are stored and returned as UTC ``TIMESTAMP`` values; the session
time zone is pinned to UTC so that rendering and casts never depend on the
machine the job runs on.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every motionlake job relies on. Adaptive execution re-plans joins
#: at runtime (broadcasting sides that turn out small, splitting skewed
#: partitions), and dynamic partition overwrite makes reruns replace only the
#: (session, id) partitions they write.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def get_session(master: str | None = None, app_name: str = "motionlake",
                shuffle_partitions: int | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings in :data:`SESSION_CONF`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of :data:`SESSION_CONF` to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent (a local test session), a fresh local folder is
    created and registered; on a cluster the setting must point at shared
    storage, so a missing value is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="motionlake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run's tables, under the shared checkpoint folder.

    Each call returns a path nobody has written to, so a job never clears or
    reuses another run's output.
    """
    base = checkpoint_dir(spark).rstrip("/")
    # A checkpoint dir is registered as <dir>/<uuid>; keep run folders beside it.
    path = f"{base}/motionlake/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of its own and read it back.

    For intermediate results that are read more than once: they are computed once, and a lost
    executor loses none of them.
    """
    path = f"{shared_dir(df.sparkSession, purpose)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
