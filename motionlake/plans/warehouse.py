"""Jobs over the stored warehouse tables: views, rules, reports, lookups and repairs.

The stored tables are the earlier cohort's ``imu_store`` (samples) and ``segment_store`` (label
segments) of a data folder, or the two tables of a warehouse that ingest wrote: every job takes
either folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.constants import CHANNELS, DEFAULT_CHUNK_TICKS, STEP_US, STRUCTURED, UNSTRUCTURED
from motionlake.functions.peaks import axis_peak, over_acc_limit, over_gyro_limit
from motionlake.operators import quality
from motionlake.operators.chunked import neighbour_across_chunks
from motionlake.operators.joins import join_per_key
from motionlake.operators.repetitions import count_repetitions as bout_repetitions
from motionlake.operators.segments import annotate_samples as tag_samples
from motionlake.operators.segments import exercise_names as name_segments
from motionlake.plans import tables
from motionlake.session import shared_dir
from motionlake.sources import warehouse as wh

#: Subject and UTC range fetched by :func:`lookup_example_range`.
EXAMPLE_LOOKUP = ("000010", "2015-01-01 00:00:00", "2018-01-01 00:00:00")

#: The ad hoc warehouse question: per stored (subject, session), sample count and span,
#: segment count and seconds of exercise.
SAMPLES_AND_EXERCISE_SQL = """
WITH s AS (
  SELECT id, session, COUNT(*) AS n_samples, MIN(ts) AS first_ts, MAX(ts) AS last_ts
  FROM imu GROUP BY id, session
), g AS (
  SELECT id, session, COUNT(*) AS n_segments,
         SUM(CASE WHEN exercise_id IS NOT NULL
                  THEN (unix_micros(ts_end) - unix_micros(ts_start)) / 1e6 END) AS exercise_seconds
  FROM segments GROUP BY id, session
)
SELECT s.id, s.session, s.n_samples, s.first_ts, s.last_ts,
       COALESCE(g.n_segments, 0) AS n_segments,
       CAST(COALESCE(g.exercise_seconds, 0) AS DOUBLE) AS exercise_seconds
FROM s LEFT JOIN g ON s.id = g.id AND s.session = g.session
"""


def _seconds(start: str = "ts_start", end: str = "ts_end"):
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def unified_imu(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unified_imu(tables.imu_store(spark, data_dir))


def unified_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unified_labels(tables.segment_store(spark, data_dir))


def axis_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.axis_peaks(tables.imu_store(spark, data_dir))


def session_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.session_span(tables.imu_store(spark, data_dir))


def session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.session_bounds(tables.imu_store(spark, data_dir))


def check_null_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_null_padding(tables.imu_store(spark, data_dir), tables.segment_store(spark, data_dir))


def check_session_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_session_gap(tables.imu_store(spark, data_dir))


def check_physical_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_physical_limits(tables.imu_store(spark, data_dir))


def validate_warehouse(spark: SparkSession, data_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """Three-row report of the warehouse rules; optionally raise when any rule fails."""
    report = quality.validation_report(tables.imu_store(spark, data_dir), tables.segment_store(spark, data_dir))
    if raise_on_failure:
        quality.raise_on_failure(report)
    return report


def warehouse_sql(spark: SparkSession, data_dir: str, query: str = SAMPLES_AND_EXERCISE_SQL) -> DataFrame:
    """Run SQL over the stored tables, registered as views ``imu`` and ``segments``."""
    tables.imu_store(spark, data_dir).createOrReplaceTempView("imu")
    tables.segment_store(spark, data_dir).createOrReplaceTempView("segments")
    return spark.sql(query)


def annotate_samples(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    """Every stored sample tagged with the code of the stored segment it falls in; with ``distinct``, equal ones once."""
    return tag_samples(tables.imu_store(spark, data_dir), tables.segment_store(spark, data_dir), distinct=distinct)


def exercise_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_segments(tables.segment_store(spark, data_dir), tables.exercise_codes(spark, data_dir))


def lookup_subject_range(spark: SparkSession, warehouse: str, subject: str, start, end,
                         session: str | None = None) -> DataFrame:
    """One subject's stored samples in [start, end], reading only that subject's partitions."""
    return wh.lookup_subject_range(wh.read_samples(spark, f"{warehouse}/imu"), subject, start, end, session)


def lookup_example_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the earlier cohort's samples in the partitioned layout, then look up
    :data:`EXAMPLE_LOOKUP` from it."""
    root = shared_dir(spark, "warehouse")
    wh.write_samples(tables.imu_store(spark, data_dir), f"{root}/imu", "append")
    subject, start, end = EXAMPLE_LOOKUP
    return lookup_subject_range(spark, root, subject, start, end)


def dedupe_sample_table(spark: SparkSession, path: str) -> DataFrame:
    """Remove repeated (id, session, ts) rows from a stored sample table in place.

    Only (session, id) partitions holding repeats are rewritten; the kept row
    of each repeat group is one of its real rows. The repaired rows are
    checkpointed before their partitions are overwritten, so the overwrite
    never reads the files it replaces.
    """
    samples = wh.read_samples(spark, path)
    counts = samples.groupBy("session", "id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("ts").alias("d"))
    affected = counts.where(F.col("n") > F.col("d")).select("session", "id")
    keep = (join_per_key(samples, affected, ["session", "id"], "left_semi")
            .groupBy("id", "session", "ts")
            .agg(F.min(F.struct(*CHANNELS)).alias("r"))
            .select("id", "session", "ts", *[F.col("r")[c].alias(c) for c in CHANNELS]))
    fixed = keep.checkpoint()
    wh.write_samples(fixed, path, "overwrite")
    return wh.read_samples(spark, path)


def dedupe_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the earlier cohort's samples, then remove repeats partition by partition."""
    root = shared_dir(spark, "warehouse")
    wh.write_samples(tables.imu_store(spark, data_dir), f"{root}/imu", "append")
    return dedupe_sample_table(spark, f"{root}/imu")


def dedupe_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One segment row per (id, session, ts_start)."""
    segs = tables.segment_store(spark, data_dir)
    return (segs.groupBy("id", "session", "ts_start")
            .agg(F.min(F.struct("ts_end", "exercise_id")).alias("r"))
            .select("id", "session", "ts_start", F.col("r")["ts_end"].alias("ts_end"),
                    F.col("r")["exercise_id"].alias("exercise_id")))


def double_stored_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, ts) stored more than once, and whether overlapping sessions or a re-ingest caused it."""
    samples = tables.imu_store(spark, data_dir)
    return (samples.groupBy("id", "ts")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("session").alias("n_sessions"))
            .where(F.col("n_rows") > 1)
            .withColumn("cause", F.when(F.col("n_sessions") > 1, F.lit("overlap")).otherwise(F.lit("reingest"))))


def session_overlap_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject, the stored ticks that lie in both sessions."""
    samples = tables.imu_store(spark, data_dir)
    both = (samples.groupBy("id", "ts")
            .agg(F.max((F.col("session") == STRUCTURED).cast("int")).alias("s"),
                 F.max((F.col("session") == UNSTRUCTURED).cast("int")).alias("u"))
            .where((F.col("s") == 1) & (F.col("u") == 1)))
    return both.groupBy("id").agg(F.count(F.lit(1)).alias("n_shared"), F.min("ts").alias("first_shared"),
                                  F.max("ts").alias("last_shared"))


def saturation_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (id, session): stored samples and how many exceed each sensor's limit."""
    samples = tables.imu_store(spark, data_dir)
    acc = over_acc_limit(axis_peak(F.col("ax"), F.col("ay"), F.col("az")))
    gyro = over_gyro_limit(axis_peak(F.col("gx"), F.col("gy"), F.col("gz")))
    return samples.groupBy("id", "session").agg(
        F.count(F.lit(1)).alias("n_samples"), F.sum(acc.cast("long")).alias("acc_over"),
        F.sum(gyro.cast("long")).alias("gyro_over"), F.sum((acc | gyro).cast("long")).alias("any_over"))


def approx_peak_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of per-sample axis peaks per (id, session).

    ``percentile_approx`` keeps a mergeable sketch per group, so partial
    aggregation happens before the shuffle and a hot subject costs no more
    than its share of rows. Rank error is about 1/accuracy.
    """
    peaks = quality.axis_peaks(tables.imu_store(spark, data_dir))

    def clean(c):
        return F.when(~F.isnan(F.col(c)), F.col(c).cast("double"))

    q = F.array(F.lit(0.5), F.lit(0.99))
    out = peaks.groupBy(F.col("subject_id").alias("id"), "session").agg(
        F.percentile_approx(clean("acc_max"), q, accuracy).alias("a"),
        F.percentile_approx(clean("gyro_max"), q, accuracy).alias("g"))
    return out.select("id", "session", F.col("a")[0].alias("acc_p50"), F.col("a")[1].alias("acc_p99"),
                      F.col("g")[0].alias("gyro_p50"), F.col("g")[1].alias("gyro_p99"))


def approx_distinct_ticks(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Per session value: exact rows and a HyperLogLog estimate of distinct (id, ts) pairs."""
    samples = tables.imu_store(spark, data_dir)
    return samples.groupBy("session").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.struct("id", "ts"), rsd).cast("double").alias("est_ticks"))


def _distinct_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.segment_store(spark, data_dir).distinct()


def bout_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exercise over the stored cohort: bouts, subjects and bout length in seconds."""
    segs = _distinct_segments(spark, data_dir).where(F.col("exercise_id").isNotNull())
    stats = segs.groupBy("exercise_id").agg(
        F.count(F.lit(1)).alias("n_bouts"), F.count_distinct("id").alias("n_subjects"),
        F.min(_seconds()).alias("min_seconds"), F.max(_seconds()).alias("max_seconds"),
        F.avg(_seconds()).alias("mean_seconds"))
    named = name_segments(stats, tables.exercise_codes(spark, data_dir))
    return named.select("exercise_id", "exercise_name", "n_bouts", "n_subjects", "min_seconds",
                        "max_seconds", "mean_seconds")


def exercise_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (id, session, exercise): bouts and total seconds, with names; rest left out."""
    segs = _distinct_segments(spark, data_dir).where(F.col("exercise_id").isNotNull())
    totals = segs.groupBy("id", "session", "exercise_id").agg(
        F.count(F.lit(1)).alias("n_bouts"), F.sum(_seconds()).alias("seconds"))
    named = name_segments(totals, tables.exercise_codes(spark, data_dir))
    return named.select("id", "session", "exercise_id", "exercise_name", "n_bouts", "seconds")


def exercise_signal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exercise (rest and unlabelled as NULL): mean and population spread of each channel."""
    tagged = annotate_samples(spark, data_dir, distinct=True)
    aggs = [F.count(F.lit(1)).alias("n_samples")]
    for c in CHANNELS:
        v = F.when(~F.isnan(F.col(c)), F.col(c).cast("double"))
        aggs += [F.avg(v).alias(f"mean_{c}"), F.stddev_pop(v).alias(f"sd_{c}")]
    return tagged.groupBy("exercise_id").agg(*aggs)


def count_repetitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the exercise of every stored bout was repeated, from its acceleration."""
    return bout_repetitions(tables.imu_store(spark, data_dir), tables.segment_store(spark, data_dir))


def segment_consistency_check(spark: SparkSession, data_dir: str,
                              chunk_us: int = DEFAULT_CHUNK_TICKS * STEP_US) -> DataFrame:
    """Stored segments that do not tile their session: gaps or overlaps, equal neighbours,
    negative length."""
    segs = _distinct_segments(spark, data_dir)
    nxt = F.struct("ts_start", F.struct("exercise_id").alias("c"))
    with_next = neighbour_across_chunks(segs, ["id", "session"], "ts_start", nxt, chunk_us, "next", "nx")
    problems = F.array(
        F.when(F.col("nx").isNotNull() & (F.col("ts_end") != F.col("nx")["ts_start"]), F.lit("gap_or_overlap")),
        F.when(F.col("nx").isNotNull() & F.col("nx")["c"]["exercise_id"].eqNullSafe(F.col("exercise_id")),
               F.lit("same_as_next")),
        F.when(F.col("ts_end") < F.col("ts_start"), F.lit("negative")))
    return (with_next.select("id", "session", "ts_start", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull()))


def segments_vs_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored (id, session): segment extent against sample span, and whether they match."""
    seg = tables.segment_store(spark, data_dir).groupBy("id", "session").agg(
        F.min("ts_start").alias("seg_start"), F.max("ts_end").alias("seg_end"))
    span = tables.imu_store(spark, data_dir).groupBy("id", "session").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    both = seg.join(span, ["id", "session"], "full")
    matches = F.coalesce((F.col("seg_start") == F.col("first_ts")) & (F.col("seg_end") == F.col("last_ts")),
                         F.lit(False))
    return both.select("id", "session", "seg_start", "seg_end", "first_ts", "last_ts", matches.alias("matches"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the stored tables registered as views
# imu_store, segment_store and exercise_codes. Tests compare the jobs above with it.

#: Largest absolute axis value; NaN beats every number, NULL axes are skipped.
ACC_PEAK_SQL = ("(CASE WHEN isnan(ax) OR isnan(ay) OR isnan(az) THEN CAST('NaN' AS FLOAT) "
                "ELSE greatest(abs(ax), abs(ay), abs(az)) END)")
GYRO_PEAK_SQL = ("(CASE WHEN isnan(gx) OR isnan(gy) OR isnan(gz) THEN CAST('NaN' AS FLOAT) "
                 "ELSE greatest(abs(gx), abs(gy), abs(gz)) END)")

UNIFIED_IMU_SQL = """
SELECT id AS subject_id, ts, ax AS acc_x, ay AS acc_y, az AS acc_z,
       gx AS gyroscope_x, gy AS gyroscope_y, gz AS gyroscope_z, session
FROM imu_store
"""

UNIFIED_LABELS_SQL = """
SELECT id AS subject_id, ts_start AS ts, exercise_id AS label, session FROM segment_store
"""

AXIS_PEAKS_SQL = f"""
SELECT id AS subject_id, session, ts, {ACC_PEAK_SQL} AS acc_max, {GYRO_PEAK_SQL} AS gyro_max FROM imu_store
"""

SESSION_SPAN_SQL = """
SELECT id AS subject_id, session, MIN(ts) AS first_ts, MAX(ts) AS last_ts FROM imu_store GROUP BY 1, 2
"""

SESSION_BOUNDS_SQL = """
SELECT id AS subject_id,
       MAX(ts) FILTER (WHERE session = 'structured') AS structured_end,
       MIN(ts) FILTER (WHERE session = 'unstructured') AS unstructured_start
FROM imu_store GROUP BY 1
"""

NULL_PADDING_SQL = f"""
SELECT * FROM (
    SELECT subject_id, span.session, UNNEST([IF(ts_start = first_ts, 'label_at_start', NULL),
                                             IF(ts_start = last_ts, 'label_at_end', NULL)]) AS reason
    FROM segment_store AS seg, ({SESSION_SPAN_SQL}) AS span
    WHERE exercise_id IS NOT NULL AND seg.id = subject_id AND seg.session = span.session)
WHERE reason IS NOT NULL
"""

SESSION_GAP_SQL = f"""
SELECT * FROM ({SESSION_BOUNDS_SQL}) WHERE structured_end >= unstructured_start
"""

PHYSICAL_LIMITS_SQL = f"""
SELECT id AS subject_id, ts, {ACC_PEAK_SQL} AS acc_max, {GYRO_PEAK_SQL} AS gyro_max FROM imu_store
WHERE {ACC_PEAK_SQL} > CAST(78.4532 AS FLOAT) OR {GYRO_PEAK_SQL} > CAST(2001 AS FLOAT)
ORDER BY subject_id, ts
"""

VALIDATION_REPORT_SQL = f"""
SELECT 'null_padding' AS rule, (SELECT COUNT(*) FROM ({NULL_PADDING_SQL})) AS n_violations
UNION ALL SELECT 'session_gap', (SELECT COUNT(*) FROM ({SESSION_GAP_SQL}))
UNION ALL SELECT 'physical_limits', (SELECT COUNT(*) FROM ({PHYSICAL_LIMITS_SQL}))
"""

VALIDATION_REPORT_WITH_PASS_SQL = f"""
SELECT rule, n_violations, n_violations = 0 AS passed FROM ({VALIDATION_REPORT_SQL})
"""

SAMPLES_AND_EXERCISE_REFERENCE_SQL = """
WITH s AS (
  SELECT id, session, COUNT(*) AS n_samples, MIN(ts) AS first_ts, MAX(ts) AS last_ts
  FROM imu_store GROUP BY 1, 2
), g AS (
  SELECT id, session, COUNT(*) AS n_segments,
         SUM(CASE WHEN exercise_id IS NOT NULL THEN epoch_us(ts_end) - epoch_us(ts_start) END) / 1e6 AS ex
  FROM segment_store GROUP BY 1, 2
)
SELECT s.*, COALESCE(g.n_segments, 0) AS n_segments, CAST(COALESCE(g.ex, 0) AS DOUBLE) AS exercise_seconds
FROM s LEFT JOIN g USING (id, session)
"""

NAMED_SEGMENTS_SQL = """
SELECT s.*, c.exercise_name FROM segment_store s LEFT JOIN exercise_codes c USING (exercise_id)
"""

DOUBLE_STORED_SQL = """
SELECT id, ts, COUNT(*) AS n_rows, COUNT(DISTINCT session) AS n_sessions,
       CASE WHEN COUNT(DISTINCT session) > 1 THEN 'overlap' ELSE 'reingest' END AS cause
FROM imu_store GROUP BY 1, 2 HAVING COUNT(*) > 1
"""

SHARED_TICKS_SQL = """
WITH t AS (
  SELECT id, ts FROM imu_store GROUP BY 1, 2
  HAVING bool_or(session = 'structured') AND bool_or(session = 'unstructured')
)
SELECT id, COUNT(*) AS n_shared, MIN(ts) AS first_shared, MAX(ts) AS last_shared FROM t GROUP BY 1
"""

SATURATION_COUNTS_SQL = f"""
SELECT id, session, COUNT(*) AS n_samples,
       COUNT(*) FILTER (WHERE {ACC_PEAK_SQL} > CAST(78.4532 AS FLOAT)) AS acc_over,
       COUNT(*) FILTER (WHERE {GYRO_PEAK_SQL} > CAST(2001 AS FLOAT)) AS gyro_over,
       COUNT(*) FILTER (WHERE {ACC_PEAK_SQL} > CAST(78.4532 AS FLOAT)
                         OR {GYRO_PEAK_SQL} > CAST(2001 AS FLOAT)) AS any_over
FROM imu_store GROUP BY 1, 2
"""

BOUT_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM segment_store WHERE exercise_id IS NOT NULL),
x AS (SELECT *, (epoch_us(ts_end) - epoch_us(ts_start)) / 1e6 AS s FROM d)
SELECT x.exercise_id, c.exercise_name, COUNT(*) AS n_bouts, COUNT(DISTINCT id) AS n_subjects,
       MIN(s) AS min_seconds, MAX(s) AS max_seconds, AVG(s) AS mean_seconds
FROM x LEFT JOIN exercise_codes c USING (exercise_id) GROUP BY 1, 2
"""

EXERCISE_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM segment_store WHERE exercise_id IS NOT NULL)
SELECT d.id, d.session, d.exercise_id, c.exercise_name, COUNT(*) AS n_bouts,
       SUM((epoch_us(ts_end) - epoch_us(ts_start)) / 1e6) AS seconds
FROM d LEFT JOIN exercise_codes c USING (exercise_id) GROUP BY 1, 2, 3, 4
"""

EXTENT_VS_SPAN_SQL = """
WITH g AS (SELECT id, session, MIN(ts_start) AS seg_start, MAX(ts_end) AS seg_end FROM segment_store GROUP BY 1, 2),
s AS (SELECT id, session, MIN(ts) AS first_ts, MAX(ts) AS last_ts FROM imu_store GROUP BY 1, 2)
SELECT COALESCE(g.id, s.id) AS id, COALESCE(g.session, s.session) AS session, seg_start, seg_end, first_ts, last_ts,
       COALESCE(seg_start = first_ts AND seg_end = last_ts, false) AS matches
FROM g FULL JOIN s ON g.id = s.id AND g.session = s.session
"""

#: Each sample with the code of the latest segment starting at or before it (as-of join).
TAGGED_SAMPLES_SQL = """
WITH d AS (SELECT DISTINCT id, session, ts_start, ts_end, exercise_id FROM segment_store),
p AS (
  SELECT id, session, ts_start,
         arg_min_null(struct_pack(code := exercise_id, e := ts_end),
                      struct_pack(r := exercise_id IS NULL, c := exercise_id, n := -epoch_us(ts_end))) AS pick
  FROM d GROUP BY 1, 2, 3
)
SELECT i.*, CASE WHEN i.ts <= p.pick.e THEN p.pick.code END AS exercise_id
FROM imu_store i ASOF LEFT JOIN p ON i.id = p.id AND i.session = p.session AND i.ts >= p.ts_start
"""

#: For every exercise bout the number of cycles, of 1 to its whole seconds, with the greatest swing.
REPETITIONS_SQL = """
WITH b AS (
  SELECT DISTINCT *, epoch_us(ts_end) - epoch_us(ts_start) AS t FROM segment_store WHERE exercise_id IS NOT NULL
), r AS (
  SELECT DISTINCT b.*, i.ts, i.ax, i.ay, i.az FROM b JOIN imu_store i
  ON i.id = b.id AND i.session = b.session AND i.ts >= b.ts_start AND i.ts < b.ts_end
), v AS (
  SELECT * FROM (UNPIVOT r ON ax, ay, az INTO NAME axis VALUE value) WHERE isfinite(value)
), d AS (
  SELECT *, value - AVG(value) OVER w AS d, MIN(value) OVER w < MAX(value) OVER w AS moves
  FROM v WINDOW w AS (PARTITION BY id, session, ts_start, ts_end, exercise_id, axis)
), f AS (
  SELECT id, session, ts_start, ts_end, exercise_id, k, axis,
         SUM(d * cos(2 * pi() * k * (epoch_us(ts) - epoch_us(ts_start)) / t)) AS c,
         SUM(d * sin(2 * pi() * k * (epoch_us(ts) - epoch_us(ts_start)) / t)) AS s
  FROM d, LATERAL (SELECT UNNEST(range(1, t // 1000000 + 1)) AS k) WHERE moves GROUP BY ALL
), p AS (
  SELECT id, session, ts_start, ts_end, exercise_id, k, SUM(c * c + s * s) AS swing FROM f GROUP BY ALL
), n AS (
  SELECT id, session, ts_start, ts_end, exercise_id, arg_max(k, (swing, -k)) AS repetitions FROM p GROUP BY ALL
)
SELECT b.* EXCLUDE t, COALESCE(n.repetitions, 0) AS repetitions
FROM b LEFT JOIN n USING (id, session, ts_start, ts_end, exercise_id)
"""
