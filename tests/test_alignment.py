"""Alignment on the 10 ms grid: hand-worked cases, a brute-force model and chunk invariance."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from motionlake.operators import align
from motionlake.plans import alignment, tables
from tests.conftest import utc_at, write_raw

CH = ["ax", "ay", "az", "gx", "gy", "gz"]


def aligned(spark, folder, chunk=4, fn=align.align_sensors):
    acc = tables.acc_samples(spark, folder)
    gyro = tables.gyro_samples(spark, folder)
    pdf = fn(acc, gyro, chunk_ticks=chunk).orderBy("id", "ts").toPandas()
    return pdf


def col(pdf, name):
    return [None if pd.isna(v) else float(v) for v in pdf[name]]


def test_leading_interior_trailing_gaps(spark, raw_dir):
    # ax: 0:-, 10:1, 40:4, 60:-; gx: 10:10, 40:40
    write_raw(raw_dir, acc=[(0, None, 0, 0), (10, 1, 0, 0), (40, 4, 0, 0), (60, None, 0, 0)],
              gyro=[(10, 10, 0, 0), (40, 40, 0, 0)])
    pdf = aligned(spark, raw_dir)
    assert len(pdf) == 7
    assert col(pdf, "ax") == [None, 1, 2, 3, 4, 4, 4]
    assert col(pdf, "gx") == [None, 10, 10, 10, 40, 40, 40]


def test_off_grid_readings_are_dropped(spark, raw_dir):
    write_raw(raw_dir, acc=[(0, 0, 0, 0), (11, 100, 0, 0), (20, 2, 0, 0), (25, 9, 0, 0)],
              gyro=[(0, 5, 0, 0)])
    pdf = aligned(spark, raw_dir)
    assert [t.to_pydatetime() for t in pdf["ts"]] == [utc_at(0), utc_at(10), utc_at(20)]
    assert col(pdf, "ax") == [0, 1, 2]
    assert col(pdf, "gx") == [5, 5, 5]


def test_gyroscope_only_times(spark, raw_dir):
    write_raw(raw_dir, acc=[(0, 0, 0, 0), (20, 2, 0, 0)], gyro=[(10, 7, 0, 0), (30, 8, 0, 0)])
    pdf = aligned(spark, raw_dir)
    assert col(pdf, "ax") == [0, 1, 2, 2]
    assert col(pdf, "gx") == [None, 7, 7, 8]


def test_first_row_wins_on_repeated_time(spark, raw_dir):
    write_raw(raw_dir, acc=[(0, 1, 0, 0), (0, 9, 0, 0), (10, 2, 0, 0)], gyro=[(0, 0, 0, 0)])
    pdf = aligned(spark, raw_dir)
    assert col(pdf, "ax") == [1, 2]


def test_nan_is_a_value_not_a_gap(spark, raw_dir):
    nan = float("nan")
    write_raw(raw_dir, acc=[(0, 0, 0, 0), (20, nan, 0, 0), (40, 4, 0, 0)], gyro=[(0, nan, 0, 0)])
    pdf = aligned(spark, raw_dir)
    ax = list(pdf["ax"])
    assert ax[0] == 0 and math.isnan(ax[1]) and math.isnan(ax[2]) and math.isnan(ax[3]) and ax[4] == 4
    assert all(math.isnan(v) for v in pdf["gx"])


def test_reindex_and_interpolate_leave_gaps(spark, raw_dir):
    write_raw(raw_dir, acc=[(0, None, 0, 0), (10, 1, 0, 0), (40, 4, 0, 0), (60, None, 0, 0)],
              gyro=[(10, 10, 0, 0), (40, 40, 0, 0)])
    re = aligned(spark, raw_dir, fn=align.reindex_to_grid)
    assert col(re, "ax") == [None, 1, None, None, 4, None, None]
    it = aligned(spark, raw_dir, fn=align.interpolate_linear)
    assert col(it, "ax") == [None, 1, 2, 3, 4, None, None]
    assert col(it, "gx") == [None, 10, None, None, 40, None, None]


def brute_force(acc_rows, gyro_rows):
    """Reference model: first reading per time, grid from the first to the last time, exact
    placement, linear interpolation of interior accelerometer gaps, then forward fill."""
    def first(rows):
        out = {}
        for t, *v in rows:
            out.setdefault(t, v)
        return out
    a, g = first(acc_rows), first(gyro_rows)
    times = sorted(set(a) | set(g))
    t0, t1 = times[0], times[-1]
    ticks = list(range(t0, t1 + 1, 10))
    grid = {t: (a.get(t, [None] * 3) + g.get(t, [None] * 3)) for t in ticks}
    cols = {c: [grid[t][i] for t in ticks] for i, c in enumerate(CH)}
    for c in ("ax", "ay", "az"):
        v = cols[c]
        present = [i for i, x in enumerate(v) if x is not None]
        out = list(v)
        for i in range(len(v)):
            if v[i] is None:
                before = [p for p in present if p < i]
                after = [p for p in present if p > i]
                if before and after:
                    i0, i1 = before[-1], after[0]
                    out[i] = v[i0] + (v[i1] - v[i0]) * (ticks[i] - ticks[i0]) / (ticks[i1] - ticks[i0])
        cols[c] = out
    for c in CH:
        last = None
        for i, x in enumerate(cols[c]):
            if x is None:
                cols[c][i] = last
            else:
                last = x
    return ticks, cols


reading = st.tuples(st.integers(0, 30).map(lambda k: k * 10), st.one_of(st.none(), st.integers(-5, 5).map(float)),
                    st.integers(-5, 5).map(float), st.one_of(st.none(), st.integers(-5, 5).map(float)))
offgrid = st.tuples(st.integers(1, 299).filter(lambda t: t % 10), st.just(99.0), st.just(99.0), st.just(99.0))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(acc=st.lists(st.one_of(reading, offgrid), min_size=1, max_size=12),
       gyro=st.lists(reading, min_size=1, max_size=12), chunk=st.sampled_from([1, 3, 7, 1000]))
def test_matches_brute_force_for_any_chunk_size(spark, acc, gyro, chunk):
    import tempfile
    folder = tempfile.mkdtemp(prefix="motionlake-prop-")
    write_raw(folder, acc=acc, gyro=gyro)
    pdf = aligned(spark, folder, chunk=chunk)
    origin = min(t for t, *_ in acc + gyro)
    on_grid_acc = [r for r in acc if (r[0] - origin) % 10 == 0]
    on_grid_gyro = [r for r in gyro if (r[0] - origin) % 10 == 0]
    last = max(t for t, *_ in acc + gyro)
    _, cols = brute_force(on_grid_acc, on_grid_gyro)
    ticks = list(range(origin, last + 1, 10))
    assert [t.to_pydatetime() for t in pdf["ts"]] == [utc_at(t) for t in ticks]
    for c in CH:
        got = col(pdf, c)
        want = cols[c][:len(ticks)] + [cols[c][-1]] * (len(ticks) - len(cols[c]))
        for g, w in zip(got, want):
            assert (g is None and w is None) or (g is not None and w is not None and math.isclose(g, w, abs_tol=1e-9))


def test_time_grid_and_bounds_on_real_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    grid = alignment.time_grid(spark, folder, chunk_ticks=64)
    bounds = alignment.recording_bounds(spark, folder).toPandas()
    expected = sum(int((r.ts_end - r.ts_start).total_seconds() * 1e6) // 10_000 + 1 for r in bounds.itertuples())
    assert grid.count() == expected
    assert grid.select("id", "ts").distinct().count() == expected


@pytest.mark.parametrize("chunk", [97, 1 << 17])
def test_chunk_size_does_not_change_aligned_rows(spark, data_root, chunk):
    folder = f"{data_root}/sf0.001"
    small = alignment.align_sensors(spark, folder, chunk_ticks=13)
    other = alignment.align_sensors(spark, folder, chunk_ticks=chunk)
    assert small.exceptAll(other).count() == 0 and other.exceptAll(small).count() == 0
