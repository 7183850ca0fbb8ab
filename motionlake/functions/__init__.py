"""Column expressions used across motionlake (all built-in Spark functions)."""

from motionlake.functions.codes import exercise_code
from motionlake.functions.paths import file_kind, file_name, parent_folder, subject_id
from motionlake.functions.peaks import axis_peak, over_acc_limit, over_gyro_limit
from motionlake.functions.timestamps import (
    cut_text, dst_problem, epoch_us, from_epoch_us, parse_local, timestamp_form,
    try_parse_local, wall_clock,
)

__all__ = [
    "exercise_code", "file_kind", "file_name", "parent_folder", "subject_id",
    "axis_peak", "over_acc_limit", "over_gyro_limit", "cut_text", "dst_problem",
    "epoch_us", "from_epoch_us", "parse_local", "timestamp_form", "try_parse_local",
    "wall_clock",
]
