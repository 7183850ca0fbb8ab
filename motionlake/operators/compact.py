"""The readings of a chunk on the grid, and the present values around each of them.

Rows arrive sorted by subject, chunk and tick. A task works on arrays over many chunks at once,
since most chunks are short and a call for each would cost more than its rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from motionlake.constants import ACC_CHANNELS, CHANNELS, GYRO_CHANNELS

#: Values of ``sensor``: the added row at a chunk's first tick, and the two sensors' readings.
ANCHOR, ACC, GYRO = 0, 1, 2
#: Rows worked on at once, at least; a chunk is never split.
BLOCK_ROWS = 1 << 17

VALUE = pa.struct([("t", pa.int64()), ("v", pa.float64())])


def _changes(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Whether each row differs from the one before it in any of ``columns``, which hold no NULL."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for name in columns:
        column = table[name]
        new[1:] |= pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy()
    return new


def _whole_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows in blocks that end where a chunk ends."""
    kept, size, wanted = [], 0, BLOCK_ROWS
    for batch in batches:
        kept.append(batch)
        size += batch.num_rows
        if size >= wanted:
            table = pa.Table.from_batches(kept).combine_chunks()
            last = int(np.flatnonzero(_changes(table, ("id", "chunk")))[-1])
            if last:
                yield table.slice(0, last)
            kept, size = table.slice(last).to_batches(), table.num_rows - last
            wanted = max(BLOCK_ROWS, 2 * size)
    if size:
        yield pa.Table.from_batches(kept).combine_chunks()


def _taken(values: pa.ChunkedArray | pa.Array, places: np.ndarray, found: np.ndarray) -> pa.Array:
    """The values at ``places``, NULL where nothing was found."""
    out = values.take(pa.array(places, mask=~found))
    return out.combine_chunks() if isinstance(out, pa.ChunkedArray) else out


def _compact(table: pa.Table, chunk_ticks: int, ahead: Sequence[str], behind: Sequence[str], every_next: bool) -> pa.RecordBatch:
    new_chunk = _changes(table, ("id", "chunk"))
    new_tick = new_chunk | _changes(table, ("tick",))
    firsts, row_of = np.flatnonzero(new_tick), np.cumsum(new_tick) - 1
    n = len(firsts)
    out = {name: table[name].take(pa.array(firsts)).combine_chunks() for name in ("id", "chunk", "tick", "start_us", "n_ticks")}

    sensor, present = table["sensor"].to_numpy(), {}
    for code, flag, channels in ((ACC, "has_acc", ACC_CHANNELS), (GYRO, "has_gyro", GYRO_CHANNELS)):
        readings = np.flatnonzero(sensor == code)
        rows = row_of[readings]
        first = np.append(True, rows[1:] != rows[:-1])[:len(rows)]  # repeats of a tick follow its first reading
        place, has = np.zeros(n, np.int64), np.zeros(n, bool)
        place[rows[first]], has[rows[first]] = readings[first], True
        for channel, axis in zip(channels, ("x", "y", "z")):
            out[channel] = _taken(table[axis], place, has)
            present[channel] = out[channel].is_valid().to_numpy(zero_copy_only=False)
        out[flag] = pa.array(has)

    # Each row's chunk as the range [begin, end) of rows.
    begins = np.flatnonzero(new_chunk[firsts])
    ends = np.append(begins[1:], n)
    begin, end = np.repeat(begins, ends - begins), np.repeat(ends, ends - begins)
    at, tick = np.arange(n), out["tick"].to_numpy()
    following = np.append(tick[1:], 0)
    following[ends - 1] = np.minimum((out["chunk"].to_numpy()[begins] + 1) * chunk_ticks, out["n_ticks"].to_numpy()[begins])
    out["next_tick"] = pa.array(following)

    def values(channel: str, places: np.ndarray, wanted: np.ndarray | bool = True) -> pa.Array:
        found = (places >= begin) & (places < end) & wanted
        fields = _taken(out["tick"], places, found), _taken(out[channel], places, found)
        return pa.StructArray.from_arrays(fields, fields=list(VALUE), mask=pa.array(~found))

    before_gap = following - tick > 1
    for channel in CHANNELS:
        last = np.maximum.accumulate(np.where(present[channel], at, -1))
        out[f"pi_{channel}"] = values(channel, last, ~present[channel])
        if channel in behind:
            out[f"qi_{channel}"] = values(channel, np.append(-1, last[:-1]))
        if channel in ahead:
            coming = np.minimum.accumulate(np.where(present[channel], at, n)[::-1])[::-1]
            out[f"ni_{channel}"] = values(channel, np.append(coming[1:], n), every_next | before_gap | ~present[channel])
    return pa.record_batch(out)


def compact_chunks(readings: DataFrame, chunk_ticks: int, ahead: Sequence[str], behind: Sequence[str],
                   every_next: bool = False) -> DataFrame:
    """One row per tick that has a reading or begins a chunk, with the first reading of each sensor.

    ``readings`` has (id, chunk, tick, start_us, n_ticks, sensor, x, y, z), sorted in this order in
    partitions that hold whole chunks; of a sensor's readings at one tick the first is taken.
    Adds ``next_tick`` (the next row's tick, or the chunk's end) and, as structs (t, v), the present
    values in the chunk around each row: ``pi_<c>`` the last one before a row without a value of its
    own, ``ni_<c>`` the first one after it for channels in ``ahead``, ``qi_<c>`` the last one before it
    for those in ``behind``. Most rows have all values and are followed by the next tick, so unless
    ``every_next`` is set, ``ni_<c>`` is left out there: writing it would cost more than all the rest.
    """
    names = [f"pi_{c}" for c in CHANNELS] + [f"ni_{c}" for c in ahead] + [f"qi_{c}" for c in behind]
    schema = ", ".join(["id string, chunk long, tick long, start_us long, n_ticks long", *[f"{c} double" for c in CHANNELS],
                        "has_acc boolean, has_gyro boolean, next_tick long", *[f"{name} struct<t: long, v: double>" for name in names]])
    columns = [part.split()[0] for part in schema.replace("struct<t: long, v: double>", "struct").split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_chunks(batches):
            yield _compact(table, chunk_ticks, ahead, behind, every_next).select(columns)

    return readings.mapInArrow(run, schema)
