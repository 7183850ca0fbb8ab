"""Readers and writers: raw recordings in, warehouse tables in and out."""

from motionlake.sources.raw import (
    discover_sessions, discover_subjects, read_raw_table, scan_accelerometer, scan_gyroscope,
    scan_labels, scan_timestamped, table_path,
)
from motionlake.sources.raw_folder import read_raw_folder
from motionlake.sources.warehouse import (
    conform_samples, conform_segments, lookup_subject_range, read_samples, read_segments,
    write_samples, write_segments,
)

__all__ = [
    "discover_sessions", "discover_subjects", "read_raw_folder", "read_raw_table",
    "scan_accelerometer", "scan_gyroscope", "scan_labels", "scan_timestamped", "table_path",
    "conform_samples", "conform_segments", "lookup_subject_range", "read_samples",
    "read_segments", "write_samples", "write_segments",
]
