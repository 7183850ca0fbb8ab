"""Jobs compared with their reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from motionlake.plans import inputs, labels, warehouse
from tests.conftest import assert_same_rows, duck_views, rows_of_duckdb, rows_of_spark

TABLES = ["accel_samples", "gyro_samples", "label_samples", "exercise_codes", "imu_store", "segment_store"]

CASES = {
    "scan_accelerometer": (inputs.scan_accelerometer, inputs.ACCELEROMETER_SAMPLES_SQL),
    "scan_gyroscope": (inputs.scan_gyroscope, inputs.GYROSCOPE_SAMPLES_SQL),
    "scan_labels": (inputs.scan_labels, inputs.LABEL_ROWS_SQL),
    "discover_subjects": (inputs.discover_subjects, inputs.SUBJECTS_WITH_ACCELEROMETER_SQL),
    "discover_sessions": (inputs.discover_sessions, inputs.SESSIONS_WITH_LABELS_SQL),
    "timestamp_formats": (inputs.timestamp_formats, inputs.TIMESTAMP_FORM_COUNTS_SQL),
    "raw_inventory": (inputs.raw_inventory, inputs.RAW_FILE_INVENTORY_SQL),
    "unknown_exercise_codes": (inputs.unknown_exercise_codes, inputs.UNKNOWN_CODES_SQL),
    "label_extent": (labels.label_extent, labels.LABEL_EXTENT_SQL),
    "label_segments": (labels.label_segments, labels.LABEL_RUNS_SQL),
    "exercise_timeline": (labels.exercise_timeline, labels.NAMED_LABEL_RUNS_SQL),
    "sessions_ending_mid_exercise": (labels.sessions_ending_mid_exercise, labels.SESSIONS_ENDING_IN_EXERCISE_SQL),
    "unified_imu": (warehouse.unified_imu, warehouse.UNIFIED_IMU_SQL),
    "unified_labels": (warehouse.unified_labels, warehouse.UNIFIED_LABELS_SQL),
    "axis_peaks": (warehouse.axis_peaks, warehouse.AXIS_PEAKS_SQL),
    "session_span": (warehouse.session_span, warehouse.SESSION_SPAN_SQL),
    "session_bounds": (warehouse.session_bounds, warehouse.SESSION_BOUNDS_SQL),
    "check_null_padding": (warehouse.check_null_padding, warehouse.NULL_PADDING_SQL),
    "check_session_gap": (warehouse.check_session_gap, warehouse.SESSION_GAP_SQL),
    "check_physical_limits": (warehouse.check_physical_limits, warehouse.PHYSICAL_LIMITS_SQL),
    "validate_warehouse": (warehouse.validate_warehouse, warehouse.VALIDATION_REPORT_WITH_PASS_SQL),
    "warehouse_sql": (warehouse.warehouse_sql, warehouse.SAMPLES_AND_EXERCISE_REFERENCE_SQL),
    "exercise_names": (warehouse.exercise_names, warehouse.NAMED_SEGMENTS_SQL),
    "double_stored_samples": (warehouse.double_stored_samples, warehouse.DOUBLE_STORED_SQL),
    "session_overlap_ticks": (warehouse.session_overlap_ticks, warehouse.SHARED_TICKS_SQL),
    "saturation_by_subject": (warehouse.saturation_by_subject, warehouse.SATURATION_COUNTS_SQL),
    "bout_duration_stats": (warehouse.bout_duration_stats, warehouse.BOUT_STATS_SQL),
    "exercise_time_totals": (warehouse.exercise_time_totals, warehouse.EXERCISE_TOTALS_SQL),
    "segments_vs_samples": (warehouse.segments_vs_samples, warehouse.EXTENT_VS_SPAN_SQL),
    "annotate_samples": (warehouse.annotate_samples, warehouse.TAGGED_SAMPLES_SQL),
    "count_repetitions": (warehouse.count_repetitions, warehouse.REPETITIONS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    duck_views(con, folder, TABLES)
    expected = rows_of_duckdb(con, sql)
    actual = rows_of_spark(job(spark, folder))
    assert_same_rows(actual, expected)
