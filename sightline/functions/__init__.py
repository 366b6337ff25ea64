"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from sightline.functions.columns import (
    MICROS_PER_HOUR, MICROS_PER_SECOND, coins, day_of, day_string, epoch_micros,
    fold, fold_or_unknown, hour_start, hours_between, month_index, month_of,
    seconds_between)

__all__ = ["MICROS_PER_HOUR", "MICROS_PER_SECOND", "coins", "day_of", "day_string",
           "epoch_micros", "fold", "fold_or_unknown", "hour_start", "hours_between",
           "month_index", "month_of", "seconds_between"]
