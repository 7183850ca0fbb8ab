"""Run-length label segments, extents, names and the as-of tagging of samples."""

from __future__ import annotations

import datetime
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motionlake.operators.segments import annotate_samples, label_extent, label_segments, segments_and_extents
from motionlake.plans import labels as label_jobs
from motionlake.plans import tables
from tests.conftest import utc_at, write_raw


def segments_of(spark, folder, chunk_us=30_000):
    rows = tables.label_rows(spark, folder)
    out = label_segments(rows, chunk_us=chunk_us).orderBy("ts_start").collect()
    return [(r.ts_start, r.ts_end, r.exercise_id) for r in out]


def test_runs_keep_leading_rest_and_zero_length_tail(spark, raw_dir):
    write_raw(raw_dir, labels=[(0, None), (10, None), (20, 1), (30, 1), (40, None), (50, 2)])
    assert segments_of(spark, raw_dir) == [
        (utc_at(0), utc_at(20), None), (utc_at(20), utc_at(40), 1),
        (utc_at(40), utc_at(50), None), (utc_at(50), utc_at(50), 2)]


def test_nan_is_rest(spark, raw_dir):
    nan = float("nan")
    write_raw(raw_dir, labels=[(0, nan), (10, nan), (20, 1)])
    assert segments_of(spark, raw_dir) == [(utc_at(0), utc_at(20), None), (utc_at(20), utc_at(20), 1)]


def test_out_of_order_and_repeated_rows(spark, raw_dir):
    write_raw(raw_dir, labels=[(30, 2), (0, 1), (10, 1), (10, 1), (20, 2)])
    assert segments_of(spark, raw_dir) == [(utc_at(0), utc_at(20), 1), (utc_at(20), utc_at(30), 2)]


def test_fractional_code_is_an_error(spark, raw_dir):
    write_raw(raw_dir, labels=[(0, 1.5)])
    with pytest.raises(Exception, match="fractional"):
        segments_of(spark, raw_dir)


def brute_runs(rows):
    rows = sorted(dict(rows).items())
    out, start = [], 0
    for i in range(1, len(rows) + 1):
        if i == len(rows) or rows[i][1] != rows[i - 1][1]:
            end = rows[i][0] if i < len(rows) else rows[-1][0]
            out.append((utc_at(rows[start][0]), utc_at(end), rows[start][1]))
            start = i
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(0, 60).map(lambda k: k * 10), st.one_of(st.none(), st.integers(1, 3))),
                     min_size=1, max_size=25, unique_by=lambda r: r[0]),
       chunk_us=st.sampled_from([10_000, 40_000, 10 ** 12]))
def test_segments_match_brute_force_for_any_chunk(spark, rows, chunk_us):
    folder = tempfile.mkdtemp(prefix="motionlake-seg-")
    write_raw(folder, labels=[(t, None if c is None else float(c)) for t, c in rows])
    got = segments_of(spark, folder, chunk_us)
    want = brute_runs([(t, c) for t, c in rows])
    assert got == want


def test_segments_tile_extent_on_real_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    segs = label_jobs.label_segments(spark, folder)
    ext = label_jobs.label_extent(spark, folder)
    agg = segs.groupBy("id", "session").agg(F.min("ts_start").alias("ts_start"), F.max("ts_end").alias("ts_end"))
    assert agg.exceptAll(ext).count() == 0 and ext.exceptAll(agg).count() == 0
    assert segs.select("id", "session", "ts_start").distinct().count() == segs.count()


def test_as_of_tagging(spark):
    t = lambda s: datetime.datetime(2020, 1, 1, 0, 0, s)
    samples = spark.createDataFrame(
        [("1", "structured", t(0), 1.0), ("1", "structured", t(5), 1.0), ("1", "structured", t(5), 1.0),
         ("1", "structured", t(9), 1.0), ("1", "unstructured", t(5), 1.0), ("2", "structured", t(1), 1.0)],
        "id string, session string, ts timestamp, ax double")
    segs = spark.createDataFrame(
        [("1", "structured", t(1), t(3), 4), ("1", "structured", t(1), t(3), 4),
         ("1", "structured", t(3), t(6), None), ("1", "structured", t(5), t(7), 6),
         ("1", "structured", t(5), t(8), 2)],
        "id string, session string, ts_start timestamp, ts_end timestamp, exercise_id int")
    for chunk in (1_000_000, 10 ** 12):
        out = sorted((r.id, r.session, r.ts, r.exercise_id)
                     for r in annotate_samples(samples, segs, chunk_us=chunk).collect())
        assert out == [("1", "structured", t(0), None), ("1", "structured", t(5), 2),
                       ("1", "structured", t(5), 2), ("1", "structured", t(9), None),
                       ("1", "unstructured", t(5), None), ("2", "structured", t(1), None)]


def test_one_pass_gives_segments_and_extents(spark):
    start = datetime.datetime(2016, 2, 17, 11)
    rows = [("a", s, start + datetime.timedelta(minutes=7 * i), None if i % 3 else 4) for s in ("structured", "unstructured") for i in range(9)]
    labels = spark.createDataFrame([*rows, ("b", "structured", start, None), ("b", "structured", None, None)],
                                   "id string, session string, ts timestamp, exercise_id int")
    segments, extents = segments_and_extents(labels)
    assert sorted(extents.collect()) == sorted(label_extent(labels).collect())
    assert sorted(map(str, segments.collect())) == sorted(map(str, label_segments(labels).collect()))
