"""Timestamp text parsing, daylight-saving checks and path parsing."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from motionlake.functions import file_kind, parent_folder, subject_id, timestamp_form
from motionlake.functions.timestamps import dst_problem, parse_local, transition_dates, wall_clock


def parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r.ts for r in df.select(parse_local(F.col("t")).alias("ts")).collect()]


def test_three_forms_and_truncation(spark):
    got = parse(spark, ["2016-02-17 11:25:00.120", "2016-02-17 11:25:00.120000", "2016-02-17T11:25:00.1234567"])
    assert got == [datetime.datetime(2016, 2, 17, 16, 25, 0, 120000),
                   datetime.datetime(2016, 2, 17, 16, 25, 0, 120000),
                   datetime.datetime(2016, 2, 17, 16, 25, 0, 123456)]


def test_summer_time_offset(spark):
    assert parse(spark, ["2016-07-01 12:00:00.000"]) == [datetime.datetime(2016, 7, 1, 16, 0)]


@pytest.mark.parametrize("text", ["2016-03-13 02:30:00.000", "2016-11-06 01:30:00.000", "17/02/2016 11:25", "2016-02-17"])
def test_bad_local_times_raise(spark, text):
    with pytest.raises(Exception):
        parse(spark, [text])


def test_dst_problem_kinds(spark):
    df = spark.createDataFrame([("2016-03-13 02:30:00.000",), ("2016-11-06 01:30:00.000",), ("2016-11-06 03:30:00.000",)],
                               "t string")
    got = [r.p for r in df.select(dst_problem(wall_clock(F.col("t"))).alias("p")).collect()]
    assert got == ["nonexistent", "ambiguous", None]
    assert datetime.date(2016, 3, 13) in transition_dates("America/New_York")


def test_forms(spark):
    df = spark.createDataFrame([("2016-02-17 11:25:00.120",), ("2016-02-17 11:25:00.120000",),
                                ("2016-02-17T11:25:00.1200000",), ("2016-02-17T11:25:00.120",)], "t string")
    assert [r.f for r in df.select(timestamp_form(F.col("t")).alias("f")).collect()] == ["ms", "us", "us7", "other"]


def test_paths(spark):
    df = spark.createDataFrame([("acc/TRL-001234_acc.parquet",), ("exercise_labels/unstructured/TRL-000007_labels.parquet",),
                                ("exercise_labels/structured/TRL-000008_labels.parquet",), ("gyro/TRL-1_x_gyro.parquet",)],
                               "p string")
    rows = df.select(subject_id(F.col("p")).alias("id"), parent_folder(F.col("p")).alias("s"),
                     file_kind(F.col("p")).alias("k")).collect()
    assert [(r.id, r.s, r.k) for r in rows] == [("001234", "acc", "acc"), ("000007", "unstructured", "unstructured"),
                                                ("000008", "structured", "structured"), ("1", "gyro", "gyro")]
