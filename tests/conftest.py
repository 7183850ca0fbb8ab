"""Shared fixtures: a local Spark session, the test-data folder, raw-table builders and
a result comparison that treats timestamps as instants and floats with a tolerance."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from motionlake.session import get_session

BASE_LOCAL = datetime.datetime(2016, 2, 17, 11, 25, 0)
#: The UTC instant of BASE_LOCAL (US/Eastern, standard time).
BASE_UTC = datetime.datetime(2016, 2, 17, 16, 25, 0)


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", app_name="motionlake-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="motionlake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def raw_dir():
    return tempfile.mkdtemp(prefix="motionlake-raw-")


def local_text(ms: float, form: str = "ms") -> str:
    """Wall-clock text ``ms`` milliseconds after BASE_LOCAL in one of the raw forms."""
    t = BASE_LOCAL + datetime.timedelta(microseconds=round(ms * 1000))
    if form == "ms":
        return t.strftime("%Y-%m-%d %H:%M:%S.") + f"{t.microsecond // 1000:03d}"
    if form == "us":
        return t.strftime("%Y-%m-%d %H:%M:%S.%f")
    return t.strftime("%Y-%m-%dT%H:%M:%S.%f") + "0"


def utc_at(ms: float) -> datetime.datetime:
    return BASE_UTC + datetime.timedelta(microseconds=round(ms * 1000))


def write_raw(folder: str, acc=(), gyro=(), labels=(), subject="000001", sessions=None) -> str:
    """Write raw tables. ``acc``/``gyro``: (ms, x, y, z); ``labels``: (ms, code) for the
    structured session, or ``sessions`` = {session: [(ms, code), ...]}."""
    def table(rows, names, path):
        cols = {"file_path": [path] * len(rows), "Timestamp": [local_text(r[0]) for r in rows]}
        for i, n in enumerate(names):
            cols[n] = pa.array([r[i + 1] for r in rows], type=pa.float64())
        return cols

    acc_cols = table(list(acc), ["Accelerometer_X", "Accelerometer_Y", "Accelerometer_Z"],
                     f"acc/TRL-{subject}_acc.parquet")
    gyro_cols = table(list(gyro), ["Gyroscope_X", "Gyroscope_Y", "Gyroscope_Z"],
                      f"gyro/TRL-{subject}_gyro.parquet")
    sessions = sessions if sessions is not None else {"structured": list(labels)}
    label_cols = {"file_path": [], "Timestamp": [], "Exercise": []}
    for session, rows in sessions.items():
        for ms, code in rows:
            label_cols["file_path"].append(f"exercise_labels/{session}/TRL-{subject}_labels.parquet")
            label_cols["Timestamp"].append(local_text(ms))
            label_cols["Exercise"].append(code)
    label_cols["Exercise"] = pa.array(label_cols["Exercise"], type=pa.float64())
    for name, cols in (("accel_samples", acc_cols), ("gyro_samples", gyro_cols), ("label_samples", label_cols)):
        schema = pa.schema([("file_path", pa.string()), ("Timestamp", pa.string())]
                           + [(k, pa.float64()) for k in cols if k not in ("file_path", "Timestamp")])
        pq.write_table(pa.table(cols, schema=schema), f"{folder}/{name}.parquet")
    return folder


def _norm(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("ts", int(v.value // 1000))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", int((v - datetime.datetime(1970, 1, 1)).total_seconds() * 1_000_000))
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4) if isinstance(v, float) else v)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> list[tuple]:
    """DuckDB rows as Python values, which keep NULL and NaN apart."""
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-6) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = sorted(actual, key=_key), sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-6), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def duck_views(con, folder: str, names) -> None:
    for name in names:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
