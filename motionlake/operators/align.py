"""Alignment of accelerometer and gyroscope readings on a regular 10 ms grid.

Per subject the grid runs from the first to the last sample time of either
sensor, anchored at the first sample (so subjects have different phases).
Each sensor keeps its first row per (subject, time) in table order. A channel
takes the reading at exactly a tick; readings between ticks are dropped.
Accelerometer channels are then interpolated linearly in time across
interior gaps, and every channel is forward-filled without limit; values
before a channel's first reading stay NULL.

Plan. Readings (not ticks) are the unit of work until the very end:

1. Both sensors are unioned into one long frame, joined to the per-subject
   bounds and given a tick number; off-grid readings are dropped.
2. One "anchor" row per chunk of ``chunk_ticks`` ticks is added, so every
   chunk has a row at its first tick, even inside a long dropout.
3. One shuffle by (id, chunk) and one sort by tick bring the readings of a tick
   together; :mod:`motionlake.operators.compact` makes them one row, with the
   first acc and gyro reading merged (the full outer merge).
4. In the same pass each row learns the last present value of each channel at
   or before it and (accelerometer) the first present value after it. These
   rows are stored; a summary of each chunk, read from there, carries values
   across chunk borders.
5. Each row expands into the ticks up to the next row with ``explode``; the
   values of a tick are plain expressions of the row. The expansion is
   local: no shuffle follows, and no array is longer than a chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionlake.constants import ACC_CHANNELS, CHANNELS, DEFAULT_CHUNK_TICKS, GYRO_CHANNELS, STEP_US
from motionlake.operators.chunked import chunk_carries, present
from motionlake.operators.compact import ACC, ANCHOR, GYRO, compact_chunks
from motionlake.operators.joins import computed_once, join_per_key
from motionlake.session import stored
from motionlake.sources.raw import ORDER_COL, with_order

AXES = ("x", "y", "z")


def sensor_long(acc: DataFrame, gyro: DataFrame) -> DataFrame:
    """Both sensors in one frame: (id, ts, sensor, x, y, z, _ord)."""
    acc, gyro = with_order(acc), with_order(gyro)
    a = acc.select("id", "ts", F.lit("acc").alias("sensor"),
                   *[F.col(c).alias(x) for c, x in zip(ACC_CHANNELS, AXES)], ORDER_COL)
    g = gyro.select("id", "ts", F.lit("gyro").alias("sensor"),
                    *[F.col(c).alias(x) for c, x in zip(GYRO_CHANNELS, AXES)], ORDER_COL)
    return a.unionByName(g)


def _first_reading(sensor: str) -> Column:
    """First reading of one sensor in table order, as a struct (or NULL if none)."""
    return F.min(F.when(F.col("sensor") == sensor,
                        F.struct(F.col(ORDER_COL).alias("o"), *[F.col(x) for x in AXES])))


def _unpack_readings() -> list[Column]:
    cols = [F.col("a")[x].alias(c) for x, c in zip(AXES, ACC_CHANNELS)]
    cols += [F.col("g")[x].alias(c) for x, c in zip(AXES, GYRO_CHANNELS)]
    cols += [F.col("a").isNotNull().alias("has_acc"), F.col("g").isNotNull().alias("has_gyro")]
    return cols


def merge_sensors(acc: DataFrame, gyro: DataFrame, flags: bool = False) -> DataFrame:
    """One row per (id, ts) seen by either sensor, pairing readings taken at the same instant.

    Each sensor keeps its first row per (id, ts) in table order. Channels of
    a sensor without a row at that instant are NULL.
    """
    merged = (sensor_long(acc, gyro).groupBy("id", "ts")
              .agg(_first_reading("acc").alias("a"), _first_reading("gyro").alias("g"))
              .select("id", "ts", *_unpack_readings()))
    return merged if flags else merged.drop("has_acc", "has_gyro")


def recording_bounds(acc: DataFrame, gyro: DataFrame) -> DataFrame:
    """(id, ts_start, ts_end): first and last sample instant over both sensors."""
    times = acc.select("id", "ts").unionByName(gyro.select("id", "ts"))
    return times.groupBy("id").agg(F.min("ts").alias("ts_start"), F.max("ts").alias("ts_end"))


def grid_bounds(bounds: DataFrame) -> DataFrame:
    """Per subject: grid origin in microseconds and number of ticks."""
    start = F.unix_micros("ts_start")
    span = F.unix_micros("ts_end") - start
    return bounds.select("id", start.alias("start_us"),
                         (F.floor(span / F.lit(STEP_US)).cast("long") + 1).alias("n_ticks"))


def subject_grids(acc: DataFrame, gyro: DataFrame) -> DataFrame:
    """(id, start_us, n_ticks) per subject, computed once for every join that needs a
    subject's grid origin."""
    return computed_once(grid_bounds(recording_bounds(acc, gyro)))


def grid_rows(acc: DataFrame, gyro: DataFrame, chunk_ticks: int = DEFAULT_CHUNK_TICKS,
              bounds: DataFrame | None = None, ahead: tuple[str, ...] = ACC_CHANNELS,
              behind: tuple[str, ...] = (), every_next: bool = False) -> DataFrame:
    """The compact grid: one row per tick holding a reading, plus one per chunk start.

    Columns: id, chunk, tick, start_us, n_ticks, next_tick (first tick of the
    next row in the chunk, or the chunk end), the six channels and the
    has_acc / has_gyro flags at the row's own tick, and per channel ``p_<c>``
    (struct t, v: last present value at or before the tick, across chunks);
    channels in ``ahead`` (by default the accelerometer) also get ``n_<c>``
    (first present value after the tick) and channels in ``behind`` get
    ``q_<c>`` (last present value before it). A row that has the channel's value and
    is followed by the next tick needs no later value; its ``n_<c>`` is NULL unless
    ``every_next`` is set. Expanding each row over
    [tick, next_tick) gives the full grid.
    """
    c = int(chunk_ticks)
    long = sensor_long(acc, gyro)
    bounds = subject_grids(acc, gyro) if bounds is None else bounds
    placed = join_per_key(long, bounds, "id")
    off = F.unix_micros("ts") - F.col("start_us")
    # A bare comparison would let the optimizer test ts for NULL inside the scan, where parsing the
    # text a second time, branch by branch, costs more than all other steps together.
    on_grid = F.coalesce(F.pmod(F.col("off_us"), F.lit(STEP_US)) == 0, F.lit(False))
    placed = (placed.withColumn("off_us", off).where(on_grid)
              .withColumn("tick", (F.col("off_us") / F.lit(STEP_US)).cast("long"))
              .withColumn("chunk", (F.col("tick") / F.lit(c)).cast("long"))
              .select("id", "chunk", "tick", "start_us", "n_ticks",
                      F.when(F.col("sensor") == "acc", F.lit(ACC)).otherwise(F.lit(GYRO)).cast("byte").alias("sensor"),
                      *[F.col(x).cast("double").alias(x) for x in AXES], ORDER_COL))
    anchors = (bounds.where(F.col("id").isNotNull())
               .select("id", "start_us", "n_ticks",
                       F.explode(F.sequence(F.lit(0).cast("long"),
                                            ((F.col("n_ticks") - 1) / F.lit(c)).cast("long")))
                       .alias("chunk"))
               .select("id", "chunk", (F.col("chunk") * F.lit(c)).alias("tick"), "start_us", "n_ticks",
                       F.lit(ANCHOR).cast("byte").alias("sensor"),
                       *[F.lit(None).cast("double").alias(x) for x in AXES],
                       F.lit(None).cast(long.schema[ORDER_COL].dataType).alias(ORDER_COL)))
    # In this order a sensor's first reading at a tick comes before its repeats.
    rows = (placed.unionByName(anchors)
            .repartition("id", "chunk")
            .sortWithinPartitions("id", "chunk", "tick", "sensor", ORDER_COL, *AXES)
            .drop(ORDER_COL))
    here = {ch: present(F.col("tick"), F.col(ch)) for ch in CHANNELS}
    chunk_end = F.least((F.col("chunk") + 1) * F.lit(c), F.col("n_ticks"))
    # Kept once: the summary of all chunks and the rows it is joined to both read it, so that the
    # readings are parsed and shuffled a single time.
    windowed = stored(compact_chunks(rows, c, ahead, behind, every_next), "compact-grid")
    # A chunk's first row knows the first present values from there on, its last row the last ones.
    borders = windowed.where((F.col("tick") == F.col("chunk") * F.lit(c)) | (F.col("next_tick") == chunk_end))
    carries = chunk_carries(borders, ["id"], "chunk", last_of={ch: F.coalesce(here[ch], F.col(f"pi_{ch}")) for ch in CHANNELS},
                            first_of={ch: F.coalesce(here[ch], F.col(f"ni_{ch}")) for ch in ahead})
    # Every chunk of rows has a summary row, so the inner join keeps all rows.
    joined = join_per_key(windowed, carries, ["id", "chunk"])
    out = [F.col(k) for k in ("id", "chunk", "tick", "next_tick", "start_us", "n_ticks",
                              *CHANNELS, "has_acc", "has_gyro")]
    out += [F.coalesce(here[ch], F.col(f"pi_{ch}"), F.col(f"prev_{ch}")).alias(f"p_{ch}") for ch in CHANNELS]
    gap = F.lit(every_next) | (F.col("next_tick") > F.col("tick") + 1)
    out += [F.when(gap | F.col(ch).isNull(), F.coalesce(F.col(f"ni_{ch}"), F.col(f"next_{ch}"))).alias(f"n_{ch}") for ch in ahead]
    out += [F.coalesce(F.col(f"qi_{ch}"), F.col(f"prev_{ch}")).alias(f"q_{ch}") for ch in behind]
    return joined.select(*out)


# ---------------------------------------------------------------------------
# Expansion of the compact grid into ticks.

MODES = ("grid", "reindex", "interpolate", "fill")


def _tick_values(mode: str, t: Column) -> list[Column]:
    """Channel values at tick ``t`` of a compact-grid row, for one output mode."""
    own = t == F.col("tick")
    cols = []
    for ch in CHANNELS:
        raw = F.when(own, F.col(ch))
        if mode == "reindex":
            cols.append(raw.alias(ch))
            continue
        p = F.col(f"p_{ch}")
        if ch in ACC_CHANNELS:
            n = F.col(f"n_{ch}")
            t0, v0, t1, v1 = p["t"], p["v"], n["t"], n["v"]
            line = v0 + (v1 - v0) * (t - t0).cast("double") / (t1 - t0).cast("double")
            interp = (F.when(own & F.col(ch).isNotNull(), F.col(ch))
                      .when(p.isNotNull() & n.isNotNull(), line))
            value = interp if mode == "interpolate" else F.coalesce(interp, v0)
        else:
            value = raw if mode == "interpolate" else p["v"]
        cols.append(value.alias(ch))
    return cols


def expand(rows: DataFrame, mode: str = "fill", keep_chunk: bool = False) -> DataFrame:
    """Expand the compact grid into one row per tick.

    ``mode``: 'grid' (id, ts only), 'reindex' (readings at their own tick, else
    NULL), 'interpolate' (accelerometer interior gaps filled by straight lines)
    or 'fill' (then every remaining gap forward-filled).
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    t = F.col("t")
    exploded = rows.where(F.col("next_tick") > F.col("tick")).select(
        "*", F.explode(F.sequence(F.col("tick"), F.col("next_tick") - 1)).alias("t"))
    ts = F.timestamp_micros(F.col("start_us") + t * F.lit(STEP_US)).alias("ts")
    cols = [F.col("id"), ts]
    if mode != "grid":
        cols += _tick_values(mode, t)
    if keep_chunk:
        cols += [F.col("chunk"), t.alias("tick")]
    return exploded.select(*cols)


def extent_ticks(extents: DataFrame, bounds: DataFrame) -> DataFrame:
    """(id, session, lo, hi): first and last tick inside each extent; extents without ticks are left out."""
    off_lo = F.unix_micros("ts_start") - F.col("start_us")
    off_hi = F.unix_micros("ts_end") - F.col("start_us")
    lo = F.greatest(F.lit(0).cast("long"),
                    F.when(off_lo <= 0, F.lit(0).cast("long"))
                    .otherwise(((off_lo + F.lit(STEP_US - 1)) / F.lit(STEP_US)).cast("long")))
    hi = F.least(F.col("n_ticks") - 1,
                 F.when(off_hi < 0, F.lit(-1).cast("long"))
                 .otherwise((off_hi / F.lit(STEP_US)).cast("long")))
    return (join_per_key(extents.select("id", "session", "ts_start", "ts_end"), bounds, "id")
            .select("id", "session", lo.alias("lo"), hi.alias("hi"))
            .where(F.col("lo") <= F.col("hi")))


def uncovered_stretches(extents: DataFrame, bounds: DataFrame) -> DataFrame:
    """(id, ts_start, ts_end): the longest runs of a subject's ticks that lie in none of its extents.

    A subject has a few extents, so its own window over them is small. One without extents has a
    single stretch, its whole recording.
    """
    spans = extent_ticks(extents, bounds).select("id", "lo", "hi")
    # An end mark after the last tick closes the stretch behind the last extent.
    marks = spans.unionByName(bounds.select("id", F.col("n_ticks").alias("lo"), F.col("n_ticks").alias("hi")))
    earlier = Window.partitionBy("id").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (marks.withColumn("first", F.coalesce(F.max("hi").over(earlier), F.lit(-1)) + 1)
            .withColumn("last", F.col("lo") - 1).where(F.col("first") <= F.col("last")))
    instant = lambda tick: F.timestamp_micros(F.col("start_us") + F.col(tick) * F.lit(STEP_US))
    return (join_per_key(gaps.select("id", "first", "last"), bounds, "id")
            .select("id", instant("first").alias("ts_start"), instant("last").alias("ts_end")))


def clip_rows(rows: DataFrame, extents: DataFrame, bounds: DataFrame, mode: str = "fill",
              chunk_ticks: int = DEFAULT_CHUNK_TICKS) -> DataFrame:
    """Ticks of the aligned series inside each session extent, both ends inclusive.

    ``extents`` has (id, session, ts_start, ts_end). The clip follows alignment
    and filling, so readings outside a session still shape its edge values; a
    tick inside two extents appears once per session. Only the ticks inside
    an extent are generated: each extent is cut into the chunks it covers and
    equi-joined to the compact grid on (id, chunk). These pieces are few, so the
    compact grid is not shuffled for them. ``bounds`` is the :func:`subject_grids`
    table the compact grid was built with.
    """
    c = int(chunk_ticks)
    spans = extent_ticks(extents, bounds)
    pieces = spans.select("id", "session", "lo", "hi",
                          F.explode(F.sequence((F.col("lo") / F.lit(c)).cast("long"),
                                               (F.col("hi") / F.lit(c)).cast("long"))).alias("chunk"))
    joined = join_per_key(rows, pieces, ["id", "chunk"])
    first = F.greatest(F.col("tick"), F.col("lo"))
    last = F.least(F.col("next_tick") - 1, F.col("hi"))
    exploded = joined.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("t"))
    t = F.col("t")
    ts = F.timestamp_micros(F.col("start_us") + t * F.lit(STEP_US)).alias("ts")
    return exploded.select("id", "session", ts, *_tick_values(mode, t))


# ---------------------------------------------------------------------------
# Public operators.

def time_grid(acc: DataFrame, gyro: DataFrame, chunk_ticks: int = DEFAULT_CHUNK_TICKS) -> DataFrame:
    """(id, ts): every tick start + k x 10 ms up to the subject's last sample."""
    c = int(chunk_ticks)
    bounds = grid_bounds(recording_bounds(acc, gyro))
    chunks = bounds.select("id", "start_us", "n_ticks",
                           F.explode(F.sequence(F.lit(0).cast("long"),
                                                ((F.col("n_ticks") - 1) / F.lit(c)).cast("long")))
                           .alias("chunk"))
    first = F.col("chunk") * F.lit(c)
    last = F.least(first + F.lit(c - 1), F.col("n_ticks") - 1)
    ticks = (chunks.repartition("id", "chunk")
             .select("id", "start_us", F.explode(F.sequence(first, last)).alias("t")))
    return ticks.select("id", F.timestamp_micros(F.col("start_us") + F.col("t") * F.lit(STEP_US)).alias("ts"))


def reindex_to_grid(acc: DataFrame, gyro: DataFrame, chunk_ticks: int = DEFAULT_CHUNK_TICKS) -> DataFrame:
    """Merged readings placed on the grid: empty ticks NULL, off-grid readings dropped."""
    return expand(grid_rows(acc, gyro, chunk_ticks), "reindex")


def interpolate_linear(acc: DataFrame, gyro: DataFrame, chunk_ticks: int = DEFAULT_CHUNK_TICKS) -> DataFrame:
    """Grid with accelerometer interior gaps filled by straight lines in time."""
    return expand(grid_rows(acc, gyro, chunk_ticks), "interpolate")


def align_sensors(acc: DataFrame, gyro: DataFrame, chunk_ticks: int = DEFAULT_CHUNK_TICKS) -> DataFrame:
    """One six-channel 100 Hz series per subject with gaps filled (interpolate, then forward-fill)."""
    return expand(grid_rows(acc, gyro, chunk_ticks), "fill")


forward_fill = align_sensors


def offgrid_readings(acc: DataFrame, gyro: DataFrame) -> DataFrame:
    """(id, ts, sensor, offset_us): first readings per sensor and time that fall between ticks."""
    long = sensor_long(acc, gyro)
    firsts = (long.groupBy("id", "ts", "sensor")
              .agg(F.min(ORDER_COL).alias("o"))
              .select("id", "ts", "sensor"))
    bounds = grid_bounds(recording_bounds(acc, gyro))
    off = F.unix_micros("ts") - F.col("start_us")
    return (join_per_key(firsts, bounds, "id")
            .select("id", "ts", "sensor", F.pmod(off, F.lit(STEP_US)).alias("offset_us"))
            .where(F.coalesce(F.col("offset_us") != 0, F.lit(False))))
