"""Exercise recognition: window features against a pandas model, one held-out prediction
per window, and held-out accuracy on a cohort whose exercises move differently."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from motionlake.ml import recognize
from motionlake.plans import recognition
from tests.conftest import local_text, utc_at, write_raw

SUBJECTS = [f"00{n:04d}" for n in range(1, 10)]
BLOCK_MS = 6_000
#: Per 6 s block: rest, exercise 1, rest, exercise 2, rest, exercise 3 (then again).
PLAN = [None, 1, None, 2, None, 3] * 2


def _signal(code, t, rng, scale):
    """Made-up motion for the test: each exercise moves a different axis at its own pace."""
    n = len(t)
    acc = np.stack([rng.normal(0, 0.1, n), rng.normal(0, 0.1, n), 9.8 + rng.normal(0, 0.1, n)], axis=1)
    gyro = rng.normal(0, 2.0, (n, 3))
    if code == 1:
        acc[:, 0] += scale * 5 * np.sin(2 * np.pi * 1.0 * t)
        gyro[:, 0] += scale * 100 * np.sin(2 * np.pi * 1.0 * t)
    elif code == 2:
        acc[:, 1] += scale * 8 * np.sin(2 * np.pi * 0.5 * t)
        gyro[:, 2] += scale * 300 * np.sin(2 * np.pi * 0.5 * t)
    elif code == 3:
        acc[:, 2] += scale * 4 * np.sin(2 * np.pi * 2.0 * t)
        gyro[:, 1] += scale * 50 * np.sin(2 * np.pi * 2.0 * t)
    return acc, gyro


def write_cohort(folder: str) -> None:
    rng = np.random.default_rng(5)
    acc_rows, gyro_rows, label_rows = [], [], []
    for i, subject in enumerate(SUBJECTS):
        origin = i * 100_000  # each subject records at its own time, on even seconds
        scale = 0.8 + 0.05 * i
        for b, code in enumerate(PLAN):
            ms = origin + b * BLOCK_MS + np.arange(0, BLOCK_MS, 10)
            acc, gyro = _signal(code, ms / 1000.0, rng, scale)
            for k, m in enumerate(ms):
                acc_rows.append((subject, m, *acc[k]))
                gyro_rows.append((subject, m, *gyro[k]))
                label_rows.append((subject, m, math.nan if code is None else float(code)))
    # Odd rows: a NaN axis, a repeated reading time, a dropped gyroscope reading.
    acc_rows[5] = (*acc_rows[5][:2], math.nan, *acc_rows[5][3:])
    acc_rows.insert(7, acc_rows[7])
    del gyro_rows[20]

    def write(name, rows, prefix, suffix, axes):
        table = {"file_path": [f"{prefix}TRL-{r[0]}{suffix}" for r in rows],
                 "Timestamp": [local_text(float(r[1])) for r in rows]}
        for j, axis in enumerate(axes):
            table[axis] = pa.array([float(r[2 + j]) for r in rows], type=pa.float64())
        pq.write_table(pa.table(table), f"{folder}/{name}.parquet")

    write("accel_samples", acc_rows, "acc/", "_acc.parquet",
          ["Accelerometer_X", "Accelerometer_Y", "Accelerometer_Z"])
    write("gyro_samples", gyro_rows, "gyro/", "_gyro.parquet", ["Gyroscope_X", "Gyroscope_Y", "Gyroscope_Z"])
    write("label_samples", label_rows, "exercise_labels/structured/", "_labels.parquet", ["Exercise"])


@pytest.fixture(scope="module")
def cohort(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("cohort"))
    write_cohort(folder)
    return folder


def test_window_features_match_pandas(spark, cohort):
    labelled = recognition.labelled_samples(spark, cohort).cache()
    tagged = labelled.toPandas()
    got = recognize.window_features(labelled).toPandas()
    tagged["window"] = (tagged["ts"].astype("int64") // 1000) // recognize.WINDOW_US
    tagged["code"] = tagged["exercise_id"].fillna(recognize.REST_CODE).astype(int)
    expected = []
    for (sid, session, window), g in tagged.groupby(["id", "session", "window"]):
        counts = g["code"].value_counts()
        top = min(counts[counts == counts.max()].index)
        row = {"id": sid, "session": session, "n_samples": len(g), "code": top,
               "pure": g["code"].nunique() == 1,
               "mean_ax": g["ax"].astype(float).mean(), "std_gz": g["gz"].astype(float).std(ddof=0),
               "max_ay": g["ay"].astype(float).max()}
        expected.append((sid, session, window, row))
    assert len(got) == len(expected)
    got["window"] = (got["window_start"].astype("int64") // 1000) // recognize.WINDOW_US
    by_key = got.set_index(["id", "session", "window"])
    for sid, session, window, row in expected:
        actual = by_key.loc[(sid, session, window)]
        assert actual["n_samples"] == row["n_samples"]
        assert actual["code"] == row["code"]
        assert bool(actual["pure"]) == row["pure"]
        for name in ("mean_ax", "std_gz", "max_ay"):
            assert actual[name] == pytest.approx(row[name], rel=1e-5, abs=1e-5)


def test_every_window_predicted_once_by_a_model_without_its_subject(spark, cohort):
    predictions = recognition.recognize_exercises(spark, cohort).toPandas()
    # 12 blocks of 6 s per subject, cut into 2 s windows.
    assert len(predictions) == len(SUBJECTS) * len(PLAN) * 3
    assert not predictions.duplicated(["id", "session", "window_start"]).any()
    assert predictions.groupby("id")["fold"].nunique().max() == 1
    assert predictions["fold"].nunique() >= 2
    truth = predictions["exercise_id"]
    assert set(truth.dropna().astype(int)) == {1, 2, 3}
    accuracy = predictions["correct"].mean()
    majority = truth.fillna(recognize.REST_CODE).value_counts(normalize=True).max()
    assert accuracy >= 0.9
    assert accuracy > majority


def test_scores_count_every_window(spark, cohort):
    scores = recognition.recognition_scores(spark, cohort)
    total = scores.agg(F.sum("n_windows")).first()[0]
    assert total == len(SUBJECTS) * len(PLAN) * 3
    rest = scores.where(F.col("exercise_id").isNull()).first()
    assert rest["n_windows"] == len(SUBJECTS) * PLAN.count(None) * 3
    assert pd.notna(rest["recall"])


def test_window_features_shuffle_by_window_after_partial_aggregation(spark):
    # Made-up tagged samples for the test: one subject, three windows.
    rows = [("000001", "structured", f"2016-02-17 16:25:0{s}.000000", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, code)
            for s, code in ((0, None), (1, 2), (3, 2), (5, None))]
    tagged = (spark.createDataFrame(rows, "id string, session string, ts string, ax double, ay double, "
                                          "az double, gx double, gy double, gz double, exercise_id int")
              .withColumn("ts", F.to_timestamp("ts")))
    features = recognize.window_features(tagged)
    plan = features._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1
    assert "id#" in exchanges[0] and "session#" in exchanges[0] and "window#" in exchanges[0]
    assert "partial_" in plan
    assert features.count() == 3


def test_unlabelled_motion_gets_a_timeline(spark, cohort, tmp_path):
    """One subject has no labels at all, the others only for their first half."""
    for name in ("accel_samples", "gyro_samples"):
        pq.write_table(pq.read_table(f"{cohort}/{name}.parquet"), f"{tmp_path}/{name}.parquet")
    labels = pq.read_table(f"{cohort}/label_samples.parquet").to_pandas()
    order = labels.groupby("file_path").cumcount()
    half = len(PLAN) * BLOCK_MS // 10 // 2
    alone = labels.file_path.str.contains(SUBJECTS[-1])
    kept = labels[(order < half) & ~alone]
    pq.write_table(pa.Table.from_pandas(kept, preserve_index=False), f"{tmp_path}/label_samples.parquet")

    found = recognition.recognize_unlabelled(spark, str(tmp_path)).toPandas().sort_values(["id", "ts_start"])
    assert found.groupby("id").stretch_start.nunique().eq(1).all() and set(found.id) == set(SUBJECTS)
    true = labels[(order >= half) | alone].copy()
    right = 0
    for subject, rows in found.groupby("id"):
        assert (rows.ts_start.iloc[1:].to_numpy() == rows.ts_end.iloc[:-1].to_numpy()).all()
        assert (rows.exercise_id.fillna(0).diff().iloc[1:] != 0).all()
        ticks = (rows.ts_end.iloc[-1] - rows.ts_start.iloc[0]) / pd.Timedelta("10ms")
        codes = true[true.file_path.str.contains(subject)].Exercise.fillna(0).to_numpy()
        assert rows.stretch_start.iloc[0] == rows.ts_start.iloc[0] and ticks == len(codes) - 1
        at = ((rows.ts_start - rows.ts_start.iloc[0]) / pd.Timedelta("10ms")).round().astype(int).to_numpy()
        predicted = rows.exercise_id.fillna(0).to_numpy()[np.searchsorted(at, np.arange(len(codes)), "right") - 1]
        right += (predicted == codes).mean()
    assert right / len(SUBJECTS) >= 0.9


@pytest.mark.parametrize("sessions, stretches", [
    ({"structured": [(10, 1.0), (80, None)]}, [(0, 0), (90, 90)]),
    ({"structured": [(-20, 1.0), (30, None)], "unstructured": [(20, 1.0), (50, None)]}, [(60, 90)]),
    ({"structured": [(0, 1.0), (90, None)]}, []),
    ({}, [(0, 90)])])
def test_stretches_are_the_ticks_outside_all_sessions(spark, raw_dir, sessions, stretches):
    ticks = [(t, 1.0, 1.0, 1.0) for t in range(0, 100, 10)]
    write_raw(raw_dir, ticks, ticks, sessions=sessions)
    rows = recognition.recognize_unlabelled(spark, raw_dir).collect()
    assert sorted((r.stretch_start, r.ts_end) for r in rows if r.ts_start == r.stretch_start) == [
        (utc_at(a), utc_at(b)) for a, b in stretches]
