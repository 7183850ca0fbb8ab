"""Data-quality rules over the stored tables.

Each rule takes DataFrames and returns the violating rows; an empty result
means the rule passes. The unified views rename the stored columns to the
long names the rules are written against (subject_id, acc_x, ..., label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlake.constants import STRUCTURED, UNSTRUCTURED
from motionlake.functions.peaks import axis_peak, over_acc_limit, over_gyro_limit
from motionlake.session import shared_dir

RULES = ("null_padding", "session_gap", "physical_limits")


def unified_imu(samples: DataFrame) -> DataFrame:
    """Stored samples of both sessions with long channel names and the session tag."""
    return samples.select(
        F.col("id").alias("subject_id"), "ts",
        F.col("ax").alias("acc_x"), F.col("ay").alias("acc_y"), F.col("az").alias("acc_z"),
        F.col("gx").alias("gyroscope_x"), F.col("gy").alias("gyroscope_y"),
        F.col("gz").alias("gyroscope_z"), "session")


def unified_labels(segments: DataFrame) -> DataFrame:
    """Stored segment starts: (subject_id, ts = ts_start, label = exercise_id, session)."""
    return segments.select(F.col("id").alias("subject_id"), F.col("ts_start").alias("ts"),
                           F.col("exercise_id").alias("label"), "session")


def axis_peaks(samples: DataFrame) -> DataFrame:
    """Per stored sample: largest absolute accelerometer and gyroscope axis value."""
    return samples.select(
        F.col("id").alias("subject_id"), "session", "ts",
        axis_peak(F.col("ax"), F.col("ay"), F.col("az")).alias("acc_max"),
        axis_peak(F.col("gx"), F.col("gy"), F.col("gz")).alias("gyro_max"))


def session_span(samples: DataFrame) -> DataFrame:
    """First and last stored sample per (subject, session)."""
    return (samples.groupBy(F.col("id").alias("subject_id"), "session")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def session_bounds(samples: DataFrame) -> DataFrame:
    """Per subject: last structured and first unstructured stored sample."""
    return (samples.groupBy(F.col("id").alias("subject_id"))
            .agg(F.max(F.when(F.col("session") == STRUCTURED, F.col("ts"))).alias("structured_end"),
                 F.min(F.when(F.col("session") == UNSTRUCTURED, F.col("ts"))).alias("unstructured_start")))


def _exercise_starts(segments: DataFrame) -> DataFrame:
    return (segments.where(F.col("exercise_id").isNotNull())
            .select(F.col("id").alias("subject_id"), "session", F.col("ts_start").alias("ts")))


def _out_of_order() -> Column:
    """Whether a subject's structured session does not end strictly before the unstructured one starts."""
    return F.col("structured_end") >= F.col("unstructured_start")


def _beyond_limits(peaks: DataFrame) -> Column:
    acc_type = peaks.schema["acc_max"].dataType.simpleString()
    gyro_type = peaks.schema["gyro_max"].dataType.simpleString()
    return over_acc_limit(F.col("acc_max"), acc_type) | over_gyro_limit(F.col("gyro_max"), gyro_type)


def check_null_padding(samples: DataFrame, segments: DataFrame) -> DataFrame:
    """Sessions whose stored samples begin or end exactly where an exercise segment starts.

    One row per (span end, matching segment row); only segment starts are
    tested, so a session that ends mid-exercise passes unless an exercise
    starts on its last sample.
    """
    spans = session_span(samples)
    ends = spans.select("subject_id", "session", F.explode(F.array(
        F.struct(F.col("first_ts").alias("ts"), F.lit("label_at_start").alias("reason")),
        F.struct(F.col("last_ts").alias("ts"), F.lit("label_at_end").alias("reason")))).alias("e"))
    ends = ends.select("subject_id", "session", F.col("e")["ts"].alias("ts"), F.col("e")["reason"].alias("reason"))
    return ends.join(_exercise_starts(segments), ["subject_id", "session", "ts"]).select("subject_id", "session", "reason")


def check_session_gap(samples: DataFrame) -> DataFrame:
    """Subjects whose structured session does not end strictly before the unstructured one starts."""
    return session_bounds(samples).where(_out_of_order())


def limit_violations(samples: DataFrame) -> DataFrame:
    """Stored samples beyond the physical limits, unordered (NaN fails, NULL axes ignored)."""
    peaks = axis_peaks(samples)
    return peaks.where(_beyond_limits(peaks)).select("subject_id", "ts", "acc_max", "gyro_max")


def check_physical_limits(samples: DataFrame) -> DataFrame:
    """Stored samples beyond the physical limits, ordered by subject, then time."""
    return limit_violations(samples).orderBy("subject_id", "ts")


def validation_report(samples: DataFrame, segments: DataFrame) -> DataFrame:
    """(rule, n_violations, passed): always three rows; a failing rule never stops the others.

    The samples are read once: one aggregate per subject and session holds all that the three rules
    need of them.
    """
    peaks = axis_peaks(samples)
    sessions = peaks.groupBy("subject_id", "session").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count_if(_beyond_limits(peaks)).alias("over"))
    # Both ends of a session meet the exercises that start there; the other figures ride along once.
    ends = sessions.select("subject_id", "session", F.inline(F.array(
        F.struct(F.col("first_ts").alias("ts"), F.col("over").alias("over"), F.lit(None).cast("timestamp").alias("last_ts")),
        F.struct(F.col("last_ts").alias("ts"), F.lit(0).cast("long").alias("over"), F.col("last_ts").alias("last_ts")))))
    starts = _exercise_starts(segments).groupBy("subject_id", "session", "ts").agg(F.count("*").alias("starts"))
    subjects = ends.join(starts, ["subject_id", "session", "ts"], "left").groupBy("subject_id").agg(
        F.sum(F.coalesce("starts", F.lit(0))).alias("padding"), F.sum("over").alias("over"),
        F.max(F.when(F.col("session") == STRUCTURED, F.col("last_ts"))).alias("structured_end"),
        F.min(F.when(F.col("session") == UNSTRUCTURED, F.col("ts"))).alias("unstructured_start"))
    totals = subjects.agg(F.sum("padding").alias("null_padding"), F.count_if(_out_of_order()).alias("session_gap"),
                          F.sum("over").alias("physical_limits"))
    counts = totals.select(F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.coalesce(F.col(rule), F.lit(0)).cast("long").alias("n_violations")) for rule in RULES])))
    return counts.withColumn("passed", F.col("n_violations") == 0)


#: Columns of :func:`violations`: the rule, then every column that some rule returns.
VIOLATION_SCHEMA = ("rule STRING, subject_id STRING, session STRING, reason STRING, structured_end TIMESTAMP, "
                    "unstructured_start TIMESTAMP, ts TIMESTAMP, acc_max FLOAT, gyro_max FLOAT")


def violations(samples: DataFrame, segments: DataFrame) -> DataFrame:
    """The violating rows of all three rules in one table; columns that a rule lacks are NULL."""
    found = {"null_padding": check_null_padding(samples, segments), "session_gap": check_session_gap(samples),
             "physical_limits": limit_violations(samples)}
    columns = [c.split() for c in VIOLATION_SCHEMA.split(", ")][1:]
    typed = [rows.select(F.lit(rule).alias("rule"), *[
        (F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns]) for rule, rows in found.items()]
    return typed[0].unionByName(typed[1]).unionByName(typed[2])


class ValidationError(Exception):
    """Raised when stored data breaks a rule.

    ``counts`` has the number of violations of every rule. ``rows`` is a table of all violating rows
    (see :func:`violations`), or None where only a report was at hand.
    """

    def __init__(self, counts: dict[str, int], rows: DataFrame | None = None, examples: str = ""):
        failed = "; ".join(f"{rule}: {n} violation(s)" for rule, n in counts.items() if n)
        super().__init__(failed + examples)
        self.counts = counts
        self.rows = rows


def raise_on_failure(report: DataFrame) -> list[tuple[str, int]]:
    """Collect the three-row report; raise :class:`ValidationError` if any rule failed."""
    counts = {r["rule"]: int(r["n_violations"]) for r in report.collect()}
    if any(counts.values()):
        raise ValidationError(counts)
    return list(counts.items())


def check_stored(samples: DataFrame, segments: DataFrame, examples: int = 5) -> None:
    """Apply all three rules; raise :class:`ValidationError` with the violating rows if any fails.

    The rows are written once to the shared working folder, from where the error's table reads them.
    Its message shows up to ``examples`` rows of each rule.
    """
    spark = samples.sparkSession
    path = f"{shared_dir(spark, 'violations')}/table"
    violations(samples, segments).write.parquet(path)
    rows = spark.read.schema(VIOLATION_SCHEMA).parquet(path)
    counts = dict.fromkeys(RULES, 0) | {r["rule"]: r["n"] for r in rows.groupBy("rule").agg(F.count("*").alias("n")).collect()}
    if any(counts.values()):
        first = [r for rule in RULES for r in rows.where(F.col("rule") == rule).limit(examples).collect()]
        shown = "".join("\n" + ", ".join(f"{k}={v}" for k, v in r.asDict().items() if v is not None) for r in first)
        raise ValidationError(counts, rows, shown)
