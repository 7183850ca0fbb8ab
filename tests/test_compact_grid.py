"""The compact grid on small rows built here."""

from __future__ import annotations

import pyarrow as pa

from motionlake.operators import compact

NAN = float("nan")
#: (id, chunk, tick, start_us, n_ticks, sensor, x, y, z): a repeated tick, a NULL axis, a NaN and two chunks of one subject.
READINGS = [
    ("a", 0, 0, 5, 15, compact.ANCHOR, None, None, None),
    ("a", 0, 1, 5, 15, compact.ACC, 1.0, None, 3.0),
    ("a", 0, 1, 5, 15, compact.ACC, 9.0, 9.0, 9.0),
    ("a", 0, 1, 5, 15, compact.GYRO, NAN, 5.0, 6.0),
    ("a", 0, 4, 5, 15, compact.ACC, 2.0, 4.0, None),
    ("a", 1, 10, 5, 15, compact.ANCHOR, None, None, None),
    ("a", 1, 12, 5, 15, compact.GYRO, 7.0, 7.0, 7.0),
    ("b", 1, 12, 5, 13, compact.GYRO, 8.0, 8.0, 8.0),
]
SCHEMA = "id string, chunk long, tick long, start_us long, n_ticks long, sensor byte, x double, y double, z double"


def test_compact_rows_know_the_values_around_them(spark):
    rows = spark.createDataFrame(READINGS, SCHEMA).coalesce(1)
    got = compact.compact_chunks(rows, 10, ("ax", "ay"), ("ax",), every_next=True).collect()
    assert [(r["id"], r["tick"], r["next_tick"], r["has_acc"], r["has_gyro"]) for r in got] == [
        ("a", 0, 1, False, False), ("a", 1, 4, True, True), ("a", 4, 10, True, False),
        ("a", 10, 12, False, False), ("a", 12, 15, False, True), ("b", 12, 13, False, True)]
    assert [r["ax"] for r in got] == [None, 1.0, 2.0, None, None, None]
    assert got[1]["ay"] is None and got[1]["gx"] != got[1]["gx"]  # the first reading counts, NaN is a value
    assert [r["ni_ax"] and tuple(r["ni_ax"]) for r in got] == [(1, 1.0), (4, 2.0), None, None, None, None]
    assert [r["qi_ax"] and tuple(r["qi_ax"]) for r in got] == [None, None, (1, 1.0), None, None, None]
    assert [r["pi_az"] and tuple(r["pi_az"]) for r in got] == [None, None, (1, 3.0), None, None, None]


def test_blocks_end_where_chunks_end(monkeypatch):
    monkeypatch.setattr(compact, "BLOCK_ROWS", 2)
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    table = pa.table({name: list(column) for name, column in zip(names, zip(*READINGS))})
    blocks = [block.to_pydict() for block in compact._whole_chunks(iter(table.to_batches(max_chunksize=1)))]
    chunks = [set(zip(b["id"], b["chunk"])) for b in blocks]
    assert len(blocks) > 1 and sum(map(len, chunks)) == len(set().union(*chunks)) == 3
    assert [t for b in blocks for t in b["tick"]] == table["tick"].to_pylist()
