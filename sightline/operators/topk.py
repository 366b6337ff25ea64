"""Top-k rows per group.

``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit`` before
the shuffle, so each map task forwards at most k rows per group and a hot
group costs no more than a cold one after the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, pos_col: str = "pos") -> DataFrame:
    """Rows ranked 1..k (no gaps, ties broken by ``order``) within each group."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(pos_col, F.row_number().over(w))
              .filter(F.col(pos_col) <= k)
              .withColumn(pos_col, F.col(pos_col).cast("int")))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The k first rows of ``df`` by ``order`` (a map-side top-k, no global sort)."""
    return df.orderBy(*order).limit(k)
