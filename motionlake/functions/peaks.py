"""Per-sample axis peaks and the sensors' physical limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from motionlake.constants import ACC_LIMIT, GYRO_LIMIT


def axis_peak(x: Column, y: Column, z: Column) -> Column:
    """Largest absolute axis value; NULL axes are skipped, NaN beats every number.

    This is the per-axis maximum, not the vector length.
    """
    return F.greatest(F.abs(x), F.abs(y), F.abs(z))


def acc_limit(dtype: str = "float") -> Column:
    """The accelerometer limit, cast to the type of the compared column.

    For 32-bit columns the limit is the float nearest 78.4532, so a stored
    value equal to it passes.
    """
    return F.lit(ACC_LIMIT).cast(dtype)


def gyro_limit(dtype: str = "float") -> Column:
    return F.lit(GYRO_LIMIT).cast(dtype)


def over_acc_limit(peak: Column, dtype: str = "float") -> Column:
    """Strictly above the accelerometer limit; NaN counts as above, NULL as not."""
    return F.coalesce(peak > acc_limit(dtype), F.lit(False))


def over_gyro_limit(peak: Column, dtype: str = "float") -> Column:
    return F.coalesce(peak > gyro_limit(dtype), F.lit(False))
