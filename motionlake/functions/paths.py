"""Column expressions that read subject, session and file kind from raw file paths.

Raw files follow ``acc/<P>-<id>_acc.parquet``, ``gyro/<P>-<id>_gyro.parquet`` and
``exercise_labels/<session>/<P>-<id>_labels.parquet`` under the raw root.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from motionlake.constants import ACC_PREFIX, GYRO_PREFIX, LABEL_PREFIX, STRUCTURED, UNSTRUCTURED


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def subject_id(path: Column) -> Column:
    """Subject id: the file name up to its first '_', then its second '-' field.

    Kept as text, so leading zeros survive ('TRL-001234_acc.parquet' gives '001234').
    """
    # Every raw row has its path, so it is cut at its separators, without a pattern and its arrays.
    stem = F.substring_index(file_name(path), "_", 1)
    first_two, first = F.substring_index(stem, "-", 2), F.substring_index(stem, "-", 1)
    return F.substring(first_two, F.length(first) + 2, F.length(first_two))


def parent_folder(path: Column) -> Column:
    """Name of the folder directly above the file, compared whole by callers."""
    return F.when(F.contains(path, F.lit("/")), F.substring_index(F.substring_index(path, "/", -2), "/", 1))


def file_kind(path: Column) -> Column:
    """One of 'acc', 'gyro', 'structured', 'unstructured', or NULL for anything else."""
    folder = parent_folder(path)
    labels = path.startswith(LABEL_PREFIX)
    return (
        F.when(path.startswith(ACC_PREFIX), F.lit("acc"))
        .when(path.startswith(GYRO_PREFIX), F.lit("gyro"))
        .when(labels & (folder == STRUCTURED), F.lit(STRUCTURED))
        .when(labels & (folder == UNSTRUCTURED), F.lit(UNSTRUCTURED))
    )
