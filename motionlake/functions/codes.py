"""Exercise codes as read from label files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exercise_code(raw: Column) -> Column:
    """Integer exercise code; NULL and NaN mean rest; a fractional code is an error."""
    value = raw.cast("double")
    return (
        F.when(value.isNull() | F.isnan(value), F.lit(None).cast("int"))
        .when(value != F.floor(value),
              F.raise_error(F.concat(F.lit("fractional exercise code: "), value.cast("string"))))
        .otherwise(value.cast("int"))
    )
