"""Gap-based sessionization: split each key's events into visits separated by
more than ``gap`` of silence.

Events are bucketed into gap-long slots per key.  Two events in one slot are
less than ``gap`` apart, so a visit can only start at the first event of a
slot, and does so exactly when the last event of the key's slot before it
lies more than ``gap`` earlier.  Slot minima and maxima come from a map-side
combined aggregation, visit numbers from a running count over the key's slots
(at most one row per slot, bounded by the time span, not by the number of
events), and events find their visit by an equi-join on (key, slot).  A key
with a huge share of events is therefore spread over many slots instead of
being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.columns import MICROS_PER_MINUTE, epoch_micros, micros_between
from sightline.operators.intervals import floor_div


def assign_visits(events: DataFrame, key: str, ts: str,
                  gap_micros: int = 30 * MICROS_PER_MINUTE) -> DataFrame:
    """``events`` with an int ``visit_no`` (1, 2, ... in time order per key)."""
    slotted = events.withColumn("_slot", floor_div(epoch_micros(ts), gap_micros))
    slots = slotted.groupBy(key, "_slot").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    in_order = Window.partitionBy(key).orderBy("_slot")
    marked = (slots.withColumn("_prev_last", F.lag("_last").over(in_order))
              .withColumn("_starts", F.when(
                  F.col("_prev_last").isNull()
                  | (micros_between("_prev_last", "_first") > gap_micros),
                  1).otherwise(0)))
    numbered = marked.select(
        key, "_slot",
        F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("int").alias("visit_no"))
    return slotted.join(numbered, [key, "_slot"]).drop("_slot")
