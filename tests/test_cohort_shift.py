"""The gap between two distributions, compared with a direct computation."""

from __future__ import annotations

import random

import pytest

from motionlake.operators.distributions import distribution_gap
from motionlake.plans.cohorts import signal_shift

NAN = float("nan")


def direct(first: list[float], second: list[float]) -> float | None:
    if not first or not second:
        return None
    below = lambda values, v: sum(x <= v for x in values) / len(values)
    return max(abs(below(first, v) - below(second, v)) for v in first + second)


def test_gap_equals_direct_computation(spark):
    draw = random.Random(4)
    rows = [(draw.choice([1, 1, 1, 1, 2, None]), "x", draw.choice([round(draw.gauss(0, 2), 1), 0.0, -0.0, None, NAN, float("inf")]), draw.random() < 0.4)
            for _ in range(1500)]
    rows += [(3, "x", None, True), (3, "x", NAN, False), (4, "x", 1.0, True), (5, "x", 1.0, True), (5, "x", 2.0, False)]
    table = spark.createDataFrame(rows, "k int, c string, v float, second boolean").repartition(7)
    found = {r["k"]: (r["n_first"], r["n_second"], r["gap"]) for r in distribution_gap(table, ["k", "c"], "v", "second").collect()}
    assert found.keys() == {r[0] for r in rows}
    for key, (n_first, n_second, gap) in found.items():
        samples = [[v for k, _, v, s in rows if k == key and s is side and v is not None and v == v] for side in (False, True)]
        assert (n_first, n_second) == tuple(map(len, samples))
        assert gap == pytest.approx(direct(*samples))


def test_repeated_rows_count_once_and_exchange_changes_nothing(spark):
    schema = "id string, ts int, ax float, ay float, az float, gx float, gy float, gz float, exercise_id int"
    a = spark.createDataFrame([("1", t, float(t), NAN, None, 0.0, 0.0, 0.0, 1) for t in range(4)] * 2, schema)
    b = spark.createDataFrame([("2", t, float(t + 2), 1.0, None, 0.0, 0.0, 0.0, 1) for t in range(4)], schema)
    found = {r.channel: (r.n_earlier, r.n_new, r["shift"]) for r in signal_shift(a, b).collect()}
    assert found == {"ax": (4, 4, 0.5), "ay": (0, 4, None), "az": (0, 0, None), **dict.fromkeys(("gx", "gy", "gz"), (4, 4, 0.0))}
    assert {r.channel: r["shift"] for r in signal_shift(b, a).collect()} == {c: s for c, (*_, s) in found.items()}
    assert signal_shift(a.limit(0), b.limit(0)).count() == 0
