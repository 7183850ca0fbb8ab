"""Jobs over stored tables run on the warehouse that ingest wrote: query, annotate and validate it."""

from __future__ import annotations

import tempfile

import pytest

from motionlake.operators import quality
from motionlake.plans import ingest, tables, warehouse
from tests.conftest import utc_at, write_raw

TICKS = range(0, 100, 10)


@pytest.fixture
def stored(spark, raw_dir):
    """A warehouse with one subject whose first session starts with an exercise and has a spike."""
    write_raw(raw_dir, subject="001003", acc=[(t, 90.0 if t == 20 else 1.0, 2.0, 3.0) for t in TICKS],
              gyro=[(t, 4.0, 5.0, 6.0) for t in TICKS],
              sessions={"structured": [(10, 1.0), (20, 1.0), (30, None)], "unstructured": [(30, None), (40, 2.0), (50, None)]})
    root = tempfile.mkdtemp(prefix="motionlake-wh-")
    ingest.ingest_cohort(spark, raw_dir, warehouse=root)
    return root


def test_one_path_serves_ingest_queries_and_rules(spark, stored):
    per_session = {(r.id, r.session): (r.n_samples, r.n_segments, r.exercise_seconds) for r in warehouse.warehouse_sql(spark, stored).collect()}
    assert per_session == {("001003", "structured"): (3, 2, 0.02), ("001003", "unstructured"): (3, 3, 0.01)}
    codes = sorted((r.session, r.ts, r.exercise_id) for r in warehouse.annotate_samples(spark, stored).collect())
    assert [c for *_, c in codes] == [1, 1, None, None, 2, None]
    report = {r.rule: r.n_violations for r in warehouse.validate_warehouse(spark, stored).collect()}
    assert report == {"null_padding": 1, "session_gap": 1, "physical_limits": 1}


def test_error_carries_rows_of_every_rule_and_full_counts(spark, stored):
    samples, segments = tables.imu_store(spark, stored), tables.segment_store(spark, stored)
    with pytest.raises(quality.ValidationError, match="reason=label_at_start") as failure:
        quality.check_stored(samples.union(samples), segments, examples=1)
    assert failure.value.counts == {"null_padding": 1, "session_gap": 1, "physical_limits": 2}
    rows = failure.value.rows.orderBy("rule").collect()
    assert [(r.rule, r.session, r.reason, r.ts and r.acc_max) for r in rows] == [
        ("null_padding", "structured", "label_at_start", None), ("physical_limits", None, None, 90.0),
        ("physical_limits", None, None, 90.0), ("session_gap", None, None, None)]
    assert rows[-1].structured_end == rows[-1].unstructured_start == utc_at(30)


def test_clean_tables_pass(spark, stored):
    samples = tables.imu_store(spark, stored).limit(0)
    assert quality.check_stored(samples, tables.segment_store(spark, stored)) is None
    assert [tuple(r) for r in quality.validation_report(samples, tables.segment_store(spark, stored)).collect()] == [
        (rule, 0, True) for rule in quality.RULES]


def test_report_reads_the_samples_once(spark, stored):
    report = warehouse.validate_warehouse(spark, stored)
    files = [f for f in report._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in f and "/imu" in f]
    assert len(files) == 1


def test_new_and_earlier_subjects_are_validated_together(spark, stored, raw_dir):
    for name, table in (("imu_store", tables.imu_store(spark, stored)), ("segment_store", tables.segment_store(spark, stored))):
        table.write.parquet(f"{raw_dir}/{name}.parquet")
    found = ingest.warehouse_violations(spark, raw_dir)
    # Every row of the subject is stored twice now: two spikes, one overlap, and two equal starts.
    assert {r.rule: r["count"] for r in found.groupBy("rule").count().collect()} == {"null_padding": 2, "session_gap": 1, "physical_limits": 2}
