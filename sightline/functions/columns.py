"""Column helpers.

Timestamps are ``timestamp_ntz`` (wall-clock, no zone).  Every helper here
stays zone-free: durations come from subtraction, because ``timestamp_diff``
reads both sides in the session zone, and calendar parts go
through ``DATE``, never through a session-zone ``timestamp``, so results do
not shift with ``spark.sql.session.timeZone`` or daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Characters removed from both ends of a label before comparing it.
EDGE_WHITESPACE = " \t"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return micros_between(epoch(), ts)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact microseconds from ``start`` to ``end``."""
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional seconds."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_SECOND))


def hours_between(start: str | Column, end: str | Column) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def hour_start(hour_index: str | Column) -> Column:
    """Timestamp of whole hour number ``hour_index`` counted from the epoch."""
    return F.timestamp_add("HOUR", _col(hour_index), epoch())


def day_of(ts: str | Column) -> Column:
    return _col(ts).cast("date")


def day_string(ts: str | Column) -> Column:
    """Calendar day written yyyy-MM-dd."""
    return day_of(ts).cast("string")


def month_of(ts: str | Column) -> Column:
    """Calendar month written yyyy-MM."""
    return F.substring(day_of(ts).cast("string"), 1, 7)


def month_index(ts: str | Column) -> Column:
    """Months since year 0 (year * 12 + month - 1), for month arithmetic."""
    d = day_of(ts)
    return F.year(d) * 12 + F.month(d) - 1


def month_label(index: str | Column) -> Column:
    """Inverse of ``month_index``: yyyy-MM."""
    i = _col(index)
    return F.format_string("%04d-%02d", F.floor(i / 12).cast("int"), (F.pmod(i, F.lit(12)) + 1).cast("int"))


def fold(label: str | Column) -> Column:
    """Trim spaces and tabs at both ends and lower-case."""
    return F.lower(F.btrim(_col(label), F.lit(EDGE_WHITESPACE)))


def fold_or_unknown(label: str | Column) -> Column:
    """``fold``, with null or empty labels as 'unknown'."""
    folded = fold(label)
    return F.when(folded.isNull() | (folded == ""), F.lit("unknown")).otherwise(folded)


def coins(quantity: str | Column = "quantity", unit: str | Column = "unit_coins") -> Column:
    """Coins of a gift transaction: quantity times unit price, as a 64-bit integer."""
    return _col(quantity).cast("bigint") * _col(unit).cast("bigint")


def money(c: str | Column) -> Column:
    """Exact money sum type."""
    return _col(c).cast("decimal(18,2)")
