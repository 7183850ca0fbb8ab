"""Repetition counts of bouts built here: known movements, odd values, and bouts cut into stretches."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest

from motionlake.operators.repetitions import count_repetitions

T0 = datetime.datetime(2020, 1, 1)
IMU = "id string, session string, ts timestamp, ax float, ay float, az float"
SEGMENTS = "id string, session string, ts_start timestamp, ts_end timestamp, exercise_id int"


def at(seconds: float) -> datetime.datetime:
    return T0 + datetime.timedelta(microseconds=round(seconds * 1e6))


def movement(start: float, seconds: float, repetitions: int, shift: float = 0.0) -> list[tuple]:
    wave = lambda t: math.sin(2 * math.pi * repetitions * t / seconds)
    return [("1", "structured", at(start + i / 50), 3 * wave(i / 50) + shift, 9.8, None if i % 7 else float("nan"))
            for i in range(int(seconds * 50))]


@pytest.mark.parametrize("stretch_us", [80_000_000, 3_000_000])
def test_known_movements(spark, stretch_us):
    rows = movement(0, 12, 5) * 2 + movement(12, 20.5, 8, 40.0) + movement(40, 0.9, 1)
    rows += [("1", "structured", at(50 + i), 1.0, float("inf"), None) for i in range(10)]
    bouts = [(0, 12, 5), (12, 32.5, 8), (40, 40.9, 0), (50, 60, 0), (70, 80, 0)]
    segments = [("1", "structured", at(a), at(b), 3) for a, b, _ in bouts] * 2 + [("1", "structured", at(32.5), at(40), None)]
    found = count_repetitions(spark.createDataFrame(rows, IMU), spark.createDataFrame(segments, SEGMENTS), stretch_us)
    assert sorted((r.ts_start, r.repetitions) for r in found.collect()) == [(at(a), n) for a, _, n in bouts]


def test_equals_direct_sums_with_gaps_and_overlapping_bouts(spark):
    draw = np.random.default_rng(2)
    times = np.sort(draw.choice(3000, 900, replace=False)) / 100
    rows = [("1", "structured", at(t), *map(float, draw.normal(size=3).astype(np.float32))) for t in times]
    spans = [(0, 14.3), (3, 30), (10, 11.5)]
    segments = spark.createDataFrame([("1", "structured", at(a), at(b), i + 1) for i, (a, b) in enumerate(spans)], SEGMENTS)
    found = {r.exercise_id: r.repetitions for r in count_repetitions(spark.createDataFrame(rows, IMU), segments, 5_000_000).collect()}
    for i, (a, b) in enumerate(spans):
        inside = np.array([r[3:] for r, t in zip(rows, times) if a <= t < b])
        t = np.array([t for t in times if a <= t < b]) - a
        swing = [np.sum(np.abs((inside - inside.mean(0)).T @ np.exp(2j * np.pi * k * t / (b - a))) ** 2) for k in range(1, int(b - a) + 1)]
        assert found[i + 1] == 1 + int(np.argmax(swing))
