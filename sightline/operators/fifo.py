"""First-in, first-out matching of what is taken from a store to what was put into it.

Spark has no operator that carries a queue from row to row.  Events are dealt
out by owner and sorted inside each partition (spilling to disk where needed);
one pass over the sorted rows then keeps only the current owner's open lots.  So
an owner with very many events is streamed in order and never held in memory.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Steps in the order in which they happen at equal times.
ADD, WITHDRAW, TAKE = 0, 1, 2


class OpenLots:
    """The lots of one owner that still have units, oldest first."""

    def __init__(self):
        self.queue: deque[dict] = deque()
        self.left: dict[object, int] = {}

    def add(self, lot: dict, units: int) -> None:
        self.queue.append(lot)
        self.left[lot["id"]] = units

    def withdraw(self, lot: dict) -> list[tuple[dict | None, int]]:
        """Take away what is left of one lot."""
        units = self.left.pop(lot["id"], 0)
        return [(lot, units)] if units else []

    def take(self, units: int) -> list[tuple[dict | None, int]]:
        """Take units from the oldest lots; those that no lot has come with None."""
        taken = []
        while units and self.queue:
            lot = self.queue[0]
            left = self.left.pop(lot["id"], 0)
            part = min(left, units)
            if part:
                taken.append((lot, part))
                units -= part
            if left > part:
                self.left[lot["id"]] = left - part
            else:
                self.queue.popleft()
        return taken + [(None, units)] if units else taken


def match_first_in_first_out(events: DataFrame, time: str | Column, ties: Sequence[str | Column] = ()) -> DataFrame:
    """For every TAKE and WITHDRAW event, the lots that its units come from.

    ``events`` has owner, step (ADD, WITHDRAW or TAKE), units (bigint), lot (a
    struct with a field ``id``, unique per owner; null for TAKE) and any further
    columns.  Events of an owner happen in order of ``time``, then step, then
    ``ties``.  ADD puts a lot of units at the end of the owner's queue, TAKE
    takes units from the front, and WITHDRAW removes what is left of its lot.

    Returns step, lot, units and the further columns of the event, one row for
    each event and lot; units that no lot has left form a row with a null lot.
    An event without an owner takes from no lot.
    """
    kept = [c for c in events.columns if c not in ("owner", "units", "lot")]
    by_owner = events.repartition("owner").sortWithinPartitions("owner", time, "step", *ties)

    def matched(batches):
        owner, lots = None, OpenLots()
        for batch in batches:
            rows, found, units = [], [], []
            columns = (batch.column(c).to_pylist() for c in ("owner", "step", "units", "lot"))
            for row, (who, step, n, lot) in enumerate(zip(*columns)):
                if who is None or who != owner:
                    owner, lots = who, OpenLots()
                if step == ADD:
                    lots.add(lot, n)
                    continue
                for source, part in lots.withdraw(lot) if step == WITHDRAW else lots.take(n):
                    rows.append(row)
                    found.append(source)
                    units.append(part)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, batch.schema.field("lot").type), pa.array(units, pa.int64()),
                 *(batch.column(c).take(at) for c in kept)], ["lot", "units", *kept])

    return by_owner.mapInArrow(matched, events.select("lot", "units", *kept).schema).filter(F.col("units") > 0)
