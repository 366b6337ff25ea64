"""Upserted tables: current recharge orders, follow edges and viewings.

Each table keeps per-key state rows in a batch-partitioned state table
(``state_table``) and derives its current rows when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.plans.follows import FOLLOW, PAIR, UNFOLLOW, follow_edges_of
from sightline.plans.recharge import current_orders_from_state, merge_order_states, order_state_of
from sightline.plans.watch import merge_view_states, view_state_of, views_from_state
from sightline.sources.schemas import FOLLOWS, RECHARGES, WATCH_LOGS
from sightline.streaming import state_table


# --------------------------------------------------------------------------- recharge orders

def upsert_recharge_batch(status_rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Upsert one batch of status rows into the order table by order_no."""
    state_table.write_batch(order_state_of(status_rows), table_dir, batch_id)


def read_recharge_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current order rows of the order table."""
    return current_orders_from_state(merge_order_states(state_table.read_state(spark, table_dir)))


def compact_recharge_orders(spark: SparkSession, table_dir: str, out_dir: str) -> None:
    """Compact the order table into ``out_dir`` (one merged row per order)."""
    state_table.compact(spark, table_dir, out_dir, merge_order_states)


def stream_recharge_orders(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Upsert status-log files arriving in ``source_dir`` into the order table."""
    return state_table.start_stream(spark, source_dir, RECHARGES, table_dir, checkpoint_dir,
                                    order_state_of, max_files_per_trigger, available_now)


# --------------------------------------------------------------------------- follow edges

def reduce_follow_actions(actions: DataFrame) -> DataFrame:
    """The actions of a batch that can still decide an edge.

    Per pair only the last unfollow matters, and only follows after it: any
    earlier follow is superseded by that unfollow whatever later batches
    bring.  Reducing a reduced log again changes nothing.
    """
    acts = actions.filter(F.col("action").isin(FOLLOW, UNFOLLOW)).select(*PAIR, "action", "acted_at").distinct()
    last_unfollow = (acts.filter(F.col("action") == UNFOLLOW)
                     .groupBy(*PAIR).agg(F.max("acted_at").alias("_last_unfollow")))
    keep = ((F.col("action") == UNFOLLOW) & (F.col("acted_at") == F.col("_last_unfollow"))) | (
        (F.col("action") == FOLLOW)
        & (F.col("_last_unfollow").isNull() | (F.col("acted_at") > F.col("_last_unfollow"))))
    return acts.join(last_unfollow, PAIR, "left").filter(keep).drop("_last_unfollow")


def merge_follow_batch(actions: DataFrame, table_dir: str, batch_id: int) -> None:
    """Merge one batch of follow/unfollow actions into the edge table."""
    state_table.write_batch(reduce_follow_actions(actions), table_dir, batch_id)


def read_follow_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current follow edges of the edge table."""
    return follow_edges_of(state_table.read_state(spark, table_dir))


def compact_follow_edges(spark: SparkSession, table_dir: str, out_dir: str) -> None:
    """Compact the edge table into ``out_dir`` (only the actions that still decide an edge)."""
    state_table.compact(spark, table_dir, out_dir, reduce_follow_actions)


def stream_follow_edges(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    return state_table.start_stream(spark, source_dir, FOLLOWS, table_dir, checkpoint_dir,
                                    reduce_follow_actions, max_files_per_trigger, available_now)


# --------------------------------------------------------------------------- viewings

def update_viewing_batch(events: DataFrame, table_dir: str, batch_id: int) -> None:
    """Apply one batch of watch events to the viewing table (a later leave
    event completes the viewing its enter event opened)."""
    state_table.write_batch(view_state_of(events), table_dir, batch_id)


def read_viewings(spark: SparkSession, table_dir: str) -> DataFrame:
    return views_from_state(merge_view_states(state_table.read_state(spark, table_dir)))


def compact_viewings(spark: SparkSession, table_dir: str, out_dir: str) -> None:
    """Compact the viewing table into ``out_dir`` (one merged state row per viewing)."""
    state_table.compact(spark, table_dir, out_dir, merge_view_states)


def stream_viewings(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    return state_table.start_stream(spark, source_dir, WATCH_LOGS, table_dir, checkpoint_dir,
                                    view_state_of, max_files_per_trigger, available_now)
