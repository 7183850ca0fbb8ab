"""Warehouse rules on small hand-built tables."""

from __future__ import annotations

import datetime

import pytest

from motionlake.operators import quality

T0 = datetime.datetime(2020, 1, 1)
IMU = "id string, session string, ts timestamp, ax float, ay float, az float, gx float, gy float, gz float"
SEG = "id string, session string, ts_start timestamp, ts_end timestamp, exercise_id int"


def at(ms):
    return T0 + datetime.timedelta(milliseconds=ms)


def imu(spark, rows):
    return spark.createDataFrame([(i, s, at(t), *v) for i, s, t, *v in rows], IMU)


def sample(i, s, t, ax=0.0, gx=0.0):
    return (i, s, t, ax, 0.0, 0.0, gx, 0.0, 0.0)


def test_padding_flags_both_ends_of_a_one_sample_session(spark):
    samples = imu(spark, [sample("1", "structured", 0)])
    segs = spark.createDataFrame([("1", "structured", at(0), at(0), 42)], SEG)
    reasons = sorted(r.reason for r in quality.check_null_padding(samples, segs).collect())
    assert reasons == ["label_at_end", "label_at_start"]


def test_padding_misses_a_session_that_ends_mid_exercise(spark):
    samples = imu(spark, [sample("1", "structured", t) for t in (0, 10, 20)])
    segs = spark.createDataFrame([("1", "structured", at(0), at(10), None),
                                  ("1", "structured", at(10), at(20), 1)], SEG)
    assert quality.check_null_padding(samples, segs).count() == 0


@pytest.mark.parametrize("unstructured,fails", [((210, 300), False), ((200, 300), True), ((0, 50), True), (None, False)])
def test_session_order(spark, unstructured, fails):
    rows = [sample("1", "structured", 100), sample("1", "structured", 200)]
    if unstructured:
        rows += [sample("1", "unstructured", t) for t in unstructured]
    assert (quality.check_session_gap(imu(spark, rows)).count() == 1) == fails


def test_session_gap_reports_structured_end_after_unstructured_start(spark):
    rows = [sample(1, "structured", 10), sample(1, "unstructured", 9)]
    out = quality.check_session_gap(imu(spark, [("1",) + r[1:] for r in rows])).collect()
    assert [(r.subject_id, r.structured_end, r.unstructured_start) for r in out] == [("1", at(10), at(9))]


@pytest.mark.parametrize("ax,gx,fails", [
    (0.0, 2001.0, False), (0.0, -2001.5, True), (78.4532, 0.0, False), (78.46, 0.0, True),
    (float("nan"), 0.0, True), (None, None, False)])
def test_limits(spark, ax, gx, fails):
    samples = spark.createDataFrame([("1", "structured", T0, ax, None if ax is None else 0.0, None if ax is None else 0.0,
                                      gx, None if gx is None else 0.0, None if gx is None else 0.0)], IMU)
    assert (quality.check_physical_limits(samples).count() == 1) == fails


def test_limit_rows_are_ordered_by_subject_then_time(spark):
    rows = [sample("2", "structured", 5, ax=100.0), sample("1", "structured", 9, ax=100.0),
            sample("1", "unstructured", 1, ax=100.0), sample("1", "structured", 1, ax=100.0)]
    out = [(r.subject_id, r.ts) for r in quality.check_physical_limits(imu(spark, rows)).collect()]
    assert out == [("1", at(1)), ("1", at(1)), ("1", at(9)), ("2", at(5))]


def test_report_always_has_three_rules_and_raises_on_failure(spark):
    samples = imu(spark, [sample("1", "structured", 0, ax=100.0)])
    segs = spark.createDataFrame([], SEG)
    report = {r.rule: (r.n_violations, r.passed) for r in quality.validation_report(samples, segs).collect()}
    assert report == {"null_padding": (0, True), "session_gap": (0, True), "physical_limits": (1, False)}
    with pytest.raises(quality.ValidationError, match="physical_limits"):
        quality.raise_on_failure(quality.validation_report(samples, segs))
