"""Label segments: per-tick exercise labels collapsed into runs.

Per label file (subject and session), rows in time order; consecutive rows
with the same code form one run (rest equals rest, time gaps do not split a
run). A segment starts at its run's first time and ends where the next run
starts; the last segment ends at the file's last time and may have zero
length. Exact repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlake.constants import DEFAULT_CHUNK_TICKS, STEP_US
from motionlake.operators.chunked import neighbour_across_chunks, time_chunk
from motionlake.operators.joins import join_per_key
from motionlake.session import stored
from motionlake.sources.raw import ORDER_COL, with_order

#: Default time span of a segmentation chunk (the same span as an alignment chunk).
DEFAULT_CHUNK_US = DEFAULT_CHUNK_TICKS * STEP_US

KEYS = ("id", "session")


def label_extent(labels: DataFrame) -> DataFrame:
    """(id, session, ts_start, ts_end): earliest and latest label time, rest included."""
    return labels.groupBy(*KEYS).agg(F.min("ts").alias("ts_start"), F.max("ts").alias("ts_end"))


def label_segments(labels: DataFrame, chunk_us: int = DEFAULT_CHUNK_US) -> DataFrame:
    """(id, session, ts_start, ts_end, exercise_id): one row per run of equal codes."""
    return segments_and_extents(labels, chunk_us)[0]


def segments_and_extents(labels: DataFrame, chunk_us: int = DEFAULT_CHUNK_US) -> tuple[DataFrame, DataFrame]:
    """:func:`label_segments` and :func:`label_extent` from one pass over the labels.

    ``labels`` has (id, session, ts, exercise_id) and optionally the table order
    ``_ord``, which picks the row kept when a time repeats.

    Runs are found per (id, session, time chunk): a row starts a run when its code differs from the
    previous row's. Only those rows and the first one of each chunk are kept, a few for many labels.
    Each chunk's first row also tells the chunk's last code and time, which decide whether it goes on
    with the run of the chunk before and where that run ends.
    """
    keys = [*KEYS, "chunk"]
    lab = with_order(labels).withColumn("chunk", time_chunk(F.col("ts"), chunk_us))
    lab = (lab.repartition(*keys)
           .groupBy(*keys, "ts")
           .agg(F.min(F.struct(F.col(ORDER_COL).alias("o"), F.col("exercise_id").alias("code")))
                ["code"].alias("code")))
    w = Window.partitionBy(*keys).orderBy("ts")
    prev = F.lag(F.struct("code")).over(w)
    lab = lab.select("*", prev.isNull().alias("first"), F.max(F.struct("ts", "code")).over(Window.partitionBy(*keys)).alias("last_row"),
                     (prev.isNotNull() & ~prev["code"].eqNullSafe(F.col("code"))).alias("change"))
    runs = stored(lab.where("first OR change"), "label-runs")
    extents = (runs.where("first").groupBy(*KEYS)
               .agg(F.min("ts").alias("ts_start"), F.max("last_row.ts").alias("ts_end")))

    later = F.expr("lead(CASE WHEN change THEN ts END, 1) IGNORE NULLS").over(w)
    runs = runs.withColumn("next_change", later)
    of_session = Window.partitionBy(*KEYS).orderBy("chunk")
    summary = (runs.where("first")
               .withColumn("before", F.lag("last_row").over(of_session))
               .withColumn("starts", F.col("before").isNull() | ~F.col("before.code").eqNullSafe(F.col("code")))
               .withColumn("first_start", F.when(F.col("starts"), F.col("ts")).otherwise(F.col("next_change")))
               .select(*keys, "starts", F.expr("lead(first_start, 1) IGNORE NULLS").over(of_session).alias("next_start"),
                       F.max("last_row.ts").over(Window.partitionBy(*KEYS)).alias("session_last")))
    ts_end = F.coalesce("next_change", "next_start", "session_last")
    segments = (runs.join(summary, keys).where(F.col("change") | F.col("starts"))
                .select("id", "session", F.col("ts").alias("ts_start"), ts_end.alias("ts_end"),
                        F.col("code").cast("int").alias("exercise_id")))
    return segments, extents


def exercise_names(segments: DataFrame, codes: DataFrame) -> DataFrame:
    """Segments with ``exercise_name`` from the dictionary, exactly as stored; NULL for rest
    and unknown codes. The dictionary is a fixed list of codes, joined by a checked broadcast."""
    names = codes.select(F.col("exercise_id").cast("int").alias("exercise_id"), "exercise_name")
    return join_per_key(segments, names, "exercise_id", "left").select(*segments.columns, "exercise_name")


def annotate_samples(samples: DataFrame, segments: DataFrame,
                     chunk_us: int = DEFAULT_CHUNK_US, distinct: bool = False) -> DataFrame:
    """Tag each sample with the code of the segment it falls in (an as-of join).

    A sample takes the segment of the same (id, session) with the latest
    ts_start at or before its ts, if ts is at or before that segment's ts_end;
    otherwise NULL. Exact repeated segment rows count once; among distinct
    segments sharing a start, the smallest non-NULL code wins.

    Samples and segment starts are unioned and ordered by time per (id, session, time chunk). A
    segment that reaches into later chunks is repeated at the start of each of them, until the next
    one starts, so every chunk knows its segment without looking at the others.

    With ``distinct``, equal tagged samples come once. They are in one chunk already, so this moves no rows.
    """
    seg = (segments.select(*KEYS, "ts_start", "ts_end", "exercise_id").distinct()
           .groupBy(*KEYS, "ts_start")
           .agg(F.min(F.struct(F.col("exercise_id").isNull().alias("rest"),
                               F.col("exercise_id").alias("code"),
                               (-F.unix_micros("ts_end")).alias("neg_end"))).alias("pick"))
           .select(*KEYS, "ts_start", F.struct(F.unix_micros("ts_start").alias("t"), F.col("pick.code").alias("code"),
                                               (-F.col("pick.neg_end")).alias("end_us")).alias("seg")))
    seg = neighbour_across_chunks(seg, KEYS, "ts_start", F.struct("ts_start"), chunk_us, "next", "following")
    until = F.least(F.timestamp_micros("seg.end_us"), F.col("following.ts_start"))
    own, last = time_chunk(F.col("ts_start"), chunk_us), time_chunk(until, chunk_us)
    seg_rows = (seg.select(*KEYS, "ts_start", "seg", F.explode(F.sequence(own, F.greatest(own, last))).alias("chunk"))
                .select(*KEYS, F.greatest("ts_start", F.timestamp_micros(F.col("chunk") * F.lit(int(chunk_us)))).alias("ts"), "chunk", "seg"))
    sample_cols = samples.columns
    values = [c for c in sample_cols if c not in (*KEYS, "ts")]
    payload = F.struct(*([F.col(c) for c in values] or [F.lit(True)])).alias("row")
    sample_rows = samples.select(*KEYS, "ts", time_chunk(F.col("ts"), chunk_us).alias("chunk"),
                                 F.lit(None).cast(seg_rows.schema["seg"].dataType).alias("seg"), payload)
    both = sample_rows.unionByName(seg_rows.withColumn("row", F.lit(None).cast(sample_rows.schema["row"].dataType)))
    # At equal times starts come before samples, and the latest start comes last.
    w = (Window.partitionBy(*KEYS, "chunk").orderBy("ts", F.col("row").isNotNull(), "seg.t")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tagged = both.withColumn("current", F.last("seg", True).over(w)).where(F.col("row").isNotNull())
    code = F.when(F.unix_micros("ts") <= F.col("current.end_us"), F.col("current.code"))
    tagged = tagged.select("chunk", *[F.col("row")[c].alias(c) if c in values else F.col(c) for c in sample_cols],
                           code.cast("int").alias("exercise_id"))
    return (tagged.distinct() if distinct else tagged).select(*sample_cols, "exercise_id")
