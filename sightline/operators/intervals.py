"""Operators over time intervals ``[start, end)``.

Spark has no interval or range join, so each operator cuts time into fixed
buckets and joins or aggregates on the bucket number, an equi-key that Spark
hash-partitions.  Bucket numbers are exact integer arithmetic on
microseconds since the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.columns import (
    MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND, epoch_micros, hour_start, seconds_between)


def floor_div(value: Column, step: int) -> Column:
    """Exact ``floor(value / step)`` for bigint ``value``."""
    s = F.lit(step).cast("bigint")
    return ((value - F.pmod(value, s)) / s).cast("bigint")


def ceil_div(value: Column, step: int) -> Column:
    return floor_div(value + F.lit(step - 1).cast("bigint"), step)


def open_at_each_hour(intervals: DataFrame, start: str, end: str,
                      distinct_cols: dict[str, str]) -> DataFrame:
    """For every whole hour h of the covered range, intervals open at instant h.

    An interval is open at h when ``start <= h < end``.  Each interval is
    expanded to the hour marks it covers (usually none or one), counted per
    hour, and left-joined to the full hour range, which runs from the hour
    holding the earliest start to the hour holding the latest end, so hours
    with nothing open appear with zeros.  ``distinct_cols`` maps an output
    name to a column whose distinct non-null values are counted per hour.
    """
    s = epoch_micros(start)
    e = epoch_micros(end)
    first = ceil_div(s, MICROS_PER_HOUR)
    last = ceil_div(e, MICROS_PER_HOUR) - 1
    marks = (intervals
             .select(*distinct_cols.values(),
                     F.explode(F.when(first <= last, F.sequence(first, last))
                               .otherwise(F.array().cast("array<bigint>"))).alias("_h")))
    counts = marks.groupBy("_h").agg(
        F.count(F.lit(1)).alias("n_open"),
        *[F.count_distinct(F.col(c)).alias(name) for name, c in distinct_cols.items()])
    grid = (intervals
            .agg(F.min(floor_div(s, MICROS_PER_HOUR)).alias("_lo"),
                 F.max(floor_div(e, MICROS_PER_HOUR)).alias("_hi"))
            .filter(F.col("_lo").isNotNull())
            .select(F.explode(F.sequence("_lo", "_hi")).alias("_h")))
    zero = F.lit(0).cast("bigint")
    return (grid.join(counts, "_h", "left")
                .select(hour_start("_h").alias("hour_start"),
                        F.coalesce("n_open", zero).alias("n_open"),
                        *[F.coalesce(name, zero).alias(name) for name in distinct_cols]))


def peak_concurrency(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per ``key``, the largest number of intervals open at one instant and the
    earliest instant it holds.

    Intervals are ``[start, end)``.  Each interval becomes +1 at start and -1
    at end; deltas are summed per (key, instant), which nets a leave and an
    enter at the same instant, so an empty interval is never open (a key
    with only empty intervals peaks at 0, first at its earliest instant).  The open count at
    an instant is the running sum of deltas.  The running sum is computed in
    two levels so a busy key is never ordered in one piece: per-minute totals
    give each minute's opening level (a window over the key's minutes), and a
    window over (key, minute) adds the deltas inside the minute.
    """
    valid = intervals.filter(F.col(end) >= F.col(start))
    # Dealt out once by (key, minute), which serves every step but the window over minutes.
    deltas = (valid.select(F.col(key), F.explode(F.array(
                  F.struct(F.col(start).alias("_t"), F.lit(1).alias("_d")),
                  F.struct(F.col(end).alias("_t"), F.lit(-1).alias("_d")))).alias("_e"))
              .select(key, "_e.*")
              .withColumn("_m", floor_div(epoch_micros("_t"), MICROS_PER_MINUTE))
              .repartition(key, "_m")
              .groupBy(key, "_m", "_t").agg(F.sum("_d").alias("_d")))
    per_minute = deltas.groupBy(key, "_m").agg(F.sum("_d").alias("_md"))
    before = per_minute.withColumn(
        "_base",
        F.coalesce(F.sum("_md").over(Window.partitionBy(key).orderBy("_m")
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    levels = (deltas.join(before.select(key, "_m", "_base"), [key, "_m"])
              .withColumn("_level", F.col("_base") + F.sum("_d").over(
                  Window.partitionBy(key, "_m").orderBy("_t")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    best = levels.groupBy(key).agg(
        F.max(F.struct(F.col("_level"), (-epoch_micros("_t")).alias("_neg"), F.col("_t"))).alias("_b"))
    return best.select(key, F.col("_b._level").cast("bigint").alias("peak_viewers"),
                       F.col("_b._t").alias("peak_at"))


def overlapping_pairs(intervals: DataFrame, group: str, ident: str, start: str, end: str,
                      bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Pairs of intervals of the same ``group`` that share time, listed once.

    A range join by bucketing: every interval is copied to the time buckets
    it touches, candidates are matched on (group, bucket), and a pair is kept
    only in the bucket holding the start of its overlap, so it is emitted
    once.  Only intervals of one group within one bucket are compared, never
    all intervals of a group.  Intervals that merely touch do not overlap.
    """
    valid = intervals.filter(F.col(end) > F.col(start))
    first = floor_div(epoch_micros(start), bucket_micros)
    last = floor_div(epoch_micros(end) - F.lit(1).cast("bigint"), bucket_micros)
    copies = valid.select(group, ident, start, end, F.explode(F.sequence(first, last)).alias("_b"))
    a = copies.select(*[F.col(c).alias(f"a_{c}") for c in (group, ident, start, end, "_b")])
    b = copies.select(*[F.col(c).alias(f"b_{c}") for c in (group, ident, start, end, "_b")])
    shared_start = F.greatest(F.col(f"a_{start}"), F.col(f"b_{start}"))
    shared_end = F.least(F.col(f"a_{end}"), F.col(f"b_{end}"))
    joined = a.join(b, (F.col(f"a_{group}") == F.col(f"b_{group}"))
                    & (F.col("a__b") == F.col("b__b"))
                    & (F.col(f"a_{ident}") < F.col(f"b_{ident}")))
    return (joined
            .filter((shared_start < shared_end)
                    & (F.col("a__b") == floor_div(epoch_micros(shared_start), bucket_micros)))
            .select(F.col(f"a_{group}").alias(group),
                    F.col(f"a_{ident}").alias("session_a"),
                    F.col(f"b_{ident}").alias("session_b"),
                    seconds_between(shared_start, shared_end).alias("overlap_seconds")))


def covered_seconds_per_hour(intervals: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """Per group and whole hour, the seconds covered by the union of its intervals.

    Each interval is clipped to every hour it touches; within one (group,
    hour) the clipped pieces are merged by gaps-and-islands (a piece opens a
    new island when it starts after every earlier piece has ended).  A
    window partition holds only the pieces of one group within one hour, so
    a streamer with many shows is spread over its hours.  Returns group,
    ``hour`` (hour number since the epoch) and ``covered_seconds``.
    """
    valid = intervals.filter(F.col(end) > F.col(start))
    s, e = epoch_micros(start), epoch_micros(end)
    pieces = (valid.select(group, s.alias("_s"), e.alias("_e"),
                           F.explode(F.sequence(floor_div(s, MICROS_PER_HOUR),
                                                floor_div(e - F.lit(1).cast("bigint"), MICROS_PER_HOUR)))
                           .alias("hour"))
              .select(group, "hour",
                      F.greatest("_s", F.col("hour") * MICROS_PER_HOUR).alias("_s"),
                      F.least("_e", (F.col("hour") + 1) * MICROS_PER_HOUR).alias("_e")))
    order = Window.partitionBy(group, "hour").orderBy("_s", "_e")
    reach = F.max("_e").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = (pieces.withColumn("_new", F.when(reach.isNull() | (F.col("_s") > reach), 1).otherwise(0))
               .withColumn("_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)))
               .groupBy(group, "hour", "_island")
               .agg((F.max("_e") - F.min("_s")).alias("_covered")))
    return islands.groupBy(group, "hour").agg(
        (F.sum("_covered") / F.lit(float(MICROS_PER_SECOND))).alias("covered_seconds"))
