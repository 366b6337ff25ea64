"""Order statistics per group without sorting a group in one task.

``top_k_sum`` returns, per group, the sum of its k largest values where k
may grow with the group (for example one percent of all senders).  It finds
the k-th largest value exactly with a radix selection: the 64-bit value is
read as four 16-bit digits, most significant first, and each round counts
the candidates per digit (at most 65,536 histogram rows per group), picks
the digit holding the k-th largest, and narrows the candidates to that
digit.  The sum is then the sum of values above the k-th largest plus the
right number of copies of it, so ties never matter.  Every round is a
map-side combined aggregation; no step holds a whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SIGN_BIT = -(2 ** 63)
_DIGIT_BITS = 16
_DIGITS = 64 // _DIGIT_BITS
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1


def _sign() -> F.Column:
    return F.lit(_SIGN_BIT).cast("bigint")


def _ordered(value: str) -> F.Column:
    """Bits of a signed bigint rearranged so unsigned order equals signed order."""
    return F.col(value).bitwiseXOR(_sign())


def kth_largest(values: DataFrame, groups: DataFrame, group_cols: Sequence[str],
                value: str, k: str, broadcast_groups: bool = False) -> DataFrame:
    """Per group of ``groups`` (with rank column ``k``), the k-th largest ``value``.

    ``broadcast_groups`` declares that ``groups`` is small (for example one
    row per calendar month of the data); its per-round state is then
    broadcast, so candidates are never shuffled by the group key alone.
    """
    keys = list(group_cols)
    cand = values.select(*keys, _ordered(value).alias("_u"))
    state = groups.select(*keys, F.col(k).cast("bigint").alias("_r"),
                          F.lit(0).cast("bigint").alias("_prefix"))
    for level in range(_DIGITS):
        shift = 64 - _DIGIT_BITS * (level + 1)
        digit = F.shiftrightunsigned(F.col("_u"), shift).bitwiseAND(F.lit(_DIGIT_MASK).cast("bigint"))
        joined = cand.join(F.broadcast(state) if broadcast_groups else state, keys)
        if level > 0:
            joined = joined.filter(
                F.shiftrightunsigned(F.col("_u"), shift + _DIGIT_BITS) == F.col("_prefix"))
        hist = joined.groupBy(*keys, digit.alias("_digit")).agg(
            F.count(F.lit(1)).alias("_n"), F.first("_r").alias("_r"), F.first("_prefix").alias("_prefix"))
        order = Window.partitionBy(*keys).orderBy(F.col("_digit").desc())
        hist = hist.withColumn("_cum", F.sum("_n").over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        chosen = hist.filter((F.col("_cum") - F.col("_n") < F.col("_r")) & (F.col("_r") <= F.col("_cum")))
        state = chosen.select(
            *keys,
            (F.col("_r") - (F.col("_cum") - F.col("_n"))).alias("_r"),
            F.shiftleft(F.col("_prefix"), _DIGIT_BITS).bitwiseOR(F.col("_digit")).alias("_prefix"))
    return state.select(*keys, F.col("_prefix").bitwiseXOR(_sign()).alias("kth_value"))


def top_k_sum(values: DataFrame, group_cols: Sequence[str], value: str,
              k_of_count: Callable[[Column], Column], broadcast_groups: bool = False) -> DataFrame:
    """Per group: n (value count), total, k = ``k_of_count(n)`` capped at n, and
    top_sum, the sum of the k largest values.  ``values`` holds one row per
    item.  See ``kth_largest`` for ``broadcast_groups``."""
    keys = list(group_cols)
    groups = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
    groups = groups.withColumn("k", F.least(k_of_count(F.col("n")).cast("bigint"), F.col("n")))
    kth = kth_largest(values, groups.filter(F.col("k") > 0), keys, value, "k", broadcast_groups)
    above = (values.join(F.broadcast(kth) if broadcast_groups else kth, keys)
             .groupBy(*keys)
             .agg(F.sum(F.when(F.col(value) > F.col("kth_value"), F.col(value))).alias("_sum_above"),
                  F.count(F.when(F.col(value) > F.col("kth_value"), 1)).alias("_n_above"),
                  F.first("kth_value").alias("kth_value")))
    out = groups.join(above, keys, "left")
    top = (F.coalesce(F.col("_sum_above"), F.lit(0))
           + (F.col("k") - F.coalesce(F.col("_n_above"), F.lit(0))) * F.col("kth_value"))
    return out.select(*keys, "n", "total", "k",
                      F.when(F.col("k") > 0, top).otherwise(F.lit(0)).cast("bigint").alias("top_sum"))
