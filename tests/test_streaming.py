"""Streaming jobs end with the batch result, and a restart adds nothing."""

from __future__ import annotations

import tempfile

from motionlake.plans import labels, warehouse
from motionlake.sources import warehouse as wh
from motionlake.streaming import incremental, limits


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_segments_equal_batch_and_restart_is_idempotent(spark, data_root):
    folder = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="motionlake-stream-")
    out = f"{work}/segments"
    incremental.stream_segments(spark, folder, out, work)
    first = wh.read_segments(spark, out)
    assert same(first, labels.label_segments(spark, folder))
    n = first.count()
    incremental.stream_segments(spark, folder, out, work)
    assert wh.read_segments(spark, out).count() == n


def test_stream_limits_equal_batch(spark, data_root):
    folder = f"{data_root}/sf0.01"
    work = tempfile.mkdtemp(prefix="motionlake-stream-")
    got = limits.stream_check_physical_limits(spark, folder, work)
    assert same(got, warehouse.check_physical_limits(spark, folder))
    again = limits.stream_check_physical_limits(spark, folder, work)
    assert again.count() == got.count()


def test_stream_ingest_equals_batch(spark, data_root):
    from motionlake.plans import ingest
    folder = f"{data_root}/sf0.001"
    streamed = incremental.stream_ingest_raw_files(spark, folder)
    batch = ingest.ingest_cohort(spark, folder, warehouse=tempfile.mkdtemp(prefix="motionlake-wh-"))
    assert same(streamed, batch)
