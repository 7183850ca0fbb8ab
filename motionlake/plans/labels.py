"""Jobs over the raw per-tick labels: segments, extents and the named exercise timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.operators import segments as seg_ops
from motionlake.plans import tables
from motionlake.plans.inputs import LABEL_ROWS_SQL


def label_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of one exercise code (or rest) per label file, with start and end instants."""
    return seg_ops.label_segments(tables.label_rows(spark, data_dir))


def label_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest label time of each labelled session, rest included."""
    return seg_ops.label_extent(tables.label_rows(spark, data_dir, keep_order=False))


def exercise_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which exercises each subject performed in each session, and when: named segments."""
    segs = label_segments(spark, data_dir)
    return seg_ops.exercise_names(segs, tables.exercise_codes(spark, data_dir))


def sessions_ending_mid_exercise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled sessions whose last segment is an exercise (the case the padding rule misses)."""
    segs = label_segments(spark, data_dir)
    ends = segs.groupBy("id", "session").agg(
        F.max(F.struct("ts_start", "exercise_id")).alias("last"),
        F.min(F.struct("ts_start", "exercise_id")).alias("first"))
    return (ends.where(F.col("last")["exercise_id"].isNotNull())
            .select("id", "session", F.col("last")["exercise_id"].alias("last_exercise"),
                    F.col("last")["ts_start"].alias("last_start"),
                    F.col("first")["exercise_id"].isNotNull().alias("starts_with_exercise")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables registered as views.

LABEL_EXTENT_SQL = f"""
WITH l AS ({LABEL_ROWS_SQL})
SELECT id, session, MIN(ts) AS ts_start, MAX(ts) AS ts_end FROM l GROUP BY 1, 2
"""

#: Runs of equal codes per label file; repeated times counted once.
LABEL_RUNS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (id, session, ts) id, session, ts, exercise_id FROM ({LABEL_ROWS_SQL})),
m AS (
  SELECT *, lag(exercise_id) OVER w AS prev, row_number() OVER w AS rn,
         MAX(ts) OVER (PARTITION BY id, session) AS last_ts
  FROM l WINDOW w AS (PARTITION BY id, session ORDER BY ts)
),
s AS (SELECT * FROM m WHERE rn = 1 OR prev IS DISTINCT FROM exercise_id)
SELECT id, session, ts AS ts_start,
       coalesce(lead(ts) OVER (PARTITION BY id, session ORDER BY ts), last_ts) AS ts_end, exercise_id
FROM s
"""

NAMED_LABEL_RUNS_SQL = f"""
SELECT r.*, c.exercise_name FROM ({LABEL_RUNS_SQL}) r
LEFT JOIN exercise_codes c ON r.exercise_id = c.exercise_id
"""

SESSIONS_ENDING_IN_EXERCISE_SQL = f"""
WITH r AS ({LABEL_RUNS_SQL}),
e AS (
  SELECT id, session, arg_max_null(exercise_id, ts_start) AS last_exercise, MAX(ts_start) AS last_start,
         arg_min_null(exercise_id, ts_start) IS NOT NULL AS starts_with_exercise
  FROM r GROUP BY 1, 2
)
SELECT * FROM e WHERE last_exercise IS NOT NULL
"""
