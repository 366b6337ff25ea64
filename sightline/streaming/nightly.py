"""Nightly build of the clean business tables from raw logs that arrive in batches.

A store keeps, for every table, the folded rows of each batch under the batch's
number (see ``state_table``).  ``add_batch`` puts one in, and ``write_tables``
merges all of them and writes the tables.  Merging does not depend on the order
or the number of batches.  So late batches, rows that come twice and a batch
that is run again all lead to the tables that one build from all rows gives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.plans import follows, gifts, live, recharge, watch
from sightline.sources.schemas import BUSINESS_SCHEMAS
from sightline.sources.scratch import new_shared_folder
from sightline.sources.sinks import write_table
from sightline.sources.tables import read_table, table_names
from sightline.streaming import state_table
from sightline.streaming.tables import reduce_follow_actions

SOURCE_ROWS, QUARANTINE, UNKNOWN_GIFTS = "source_rows", "quarantined_watch_events", "unknown_gift_ids"


@dataclass(frozen=True)
class FoldedTable:
    """A table whose state folds from the rows of a log, merges over batches and gives the current rows."""

    log: str
    fold: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    current: Callable[[DataFrame], DataFrame] = lambda state: state


# Where copies are few, a batch keeps them until it is merged: finding them would shuffle every row once more.
TABLES = {
    "clean_watch_events": FoldedTable("watch_logs", watch.flagged_watch_events, DataFrame.distinct),
    "watch_views": FoldedTable("watch_logs", watch.view_state_of, watch.merge_view_states, watch.views_from_state),
    "current_recharge_orders": FoldedTable("recharges", recharge.order_state_of, recharge.merge_order_states,
                                           recharge.current_orders_from_state),
    "clean_live_sessions": FoldedTable("live_sessions", live.sessions_of, live.sessions_of, live.clean_live_sessions_of),
    "gift_ledger": FoldedTable("gift_sends", lambda rows: rows, lambda rows: rows.dropDuplicates(["txn_id"])),
    "current_follow_edges": FoldedTable("follows", reduce_follow_actions, reduce_follow_actions,
                                        follows.follow_edges_of),
}
ASIDE = {QUARANTINE: FoldedTable("watch_logs", lambda rows: watch.split_watch_events(rows)[1].distinct(),
                                 DataFrame.distinct)}
LOGS = sorted({table.log for table in TABLES.values()})


def _all_at_once(jobs: Iterable[Callable[[], None]]) -> None:
    """Run Spark jobs side by side, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        for done in [pool.submit(job) for job in jobs]:
            done.result()


def add_batch(spark: SparkSession, data_dir: str, store_dir: str, batch_id: int) -> None:
    """Fold the logs found in ``data_dir`` into the store; a batch of the same number is replaced.

    A batch may hold any of the logs.
    """
    present = set(table_names(spark, data_dir))
    logs = {log: read_table(spark, data_dir, log, declared=True) if log in present
            else spark.createDataFrame([], BUSINESS_SCHEMAS[log]) for log in LOGS}
    counts = [rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(log).alias("log"), "n") for log, rows in logs.items()]
    all_counts = counts[0]
    for one in counts[1:]:
        all_counts = all_counts.unionByName(one)

    def writing(name: str, state: DataFrame) -> Callable[[], None]:
        return lambda: state_table.write_batch(state, f"{store_dir}/{name}", batch_id)

    _all_at_once([writing(SOURCE_ROWS, all_counts),
                  *(writing(name, table.fold(logs[table.log])) for name, table in (TABLES | ASIDE).items())])


def merged_state(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """The state of a table over all batches of the store."""
    table = (TABLES | ASIDE)[name]
    # Without the schema, a table of which no batch had rows could not be read.
    schema = table.fold(spark.createDataFrame([], BUSINESS_SCHEMAS[table.log])).schema
    state = spark.read.schema(schema).parquet(f"{store_dir}/{name}")
    return table.merge(state.drop(state_table.STREAM_COLUMN, state_table.BATCH_COLUMN))


def write_tables(spark: SparkSession, store_dir: str, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Write all tables of the store below ``out_dir`` and tell how many rows each has.

    Beside them go the watch events with an unknown action and the ids of gifts
    that are not in ``catalog``.  A table written there before is replaced.
    """
    rows = {name: table.current(merged_state(spark, store_dir, name)) for name, table in (TABLES | ASIDE).items()}
    # One row per gift on offer, which does not grow with traffic.
    rows["gift_ledger"], rows[UNKNOWN_GIFTS] = gifts.gift_ledger_of(rows["gift_ledger"], F.broadcast(catalog))
    _all_at_once([lambda name=name, df=df: write_table(df, f"{out_dir}/{name}") for name, df in rows.items()])

    def count_of(table: str, name: str, column: str) -> DataFrame:
        n = {c: F.count(F.lit(1)) if c == column else F.lit(0).cast("bigint") for c in ("n_rows", "n_quarantined")}
        return spark.read.parquet(f"{out_dir}/{name}").agg(*[v.alias(c) for c, v in n.items()]).select(
            F.lit(table).alias("table_name"), F.lit(TABLES[table].log).alias("log"), *n)

    counts = count_of("clean_watch_events", QUARANTINE, "n_quarantined")
    for name in TABLES:
        counts = counts.unionByName(count_of(name, name, "n_rows"))
    source = spark.read.schema("log string, n long").parquet(f"{store_dir}/{SOURCE_ROWS}").groupBy("log").agg(
        F.sum("n").alias("n_source_rows"))
    return (counts.groupBy("table_name", "log")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_quarantined").alias("n_quarantined"))
            .join(source, "log").select("table_name", "n_source_rows", "n_rows", "n_quarantined"))


def nightly_table_build(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        store_dir: str | None = None, batch_id: int = 0) -> DataFrame:
    """Add the logs of ``data_dir`` as a batch, write all tables, and tell how many rows each has.

    Without folders for the store and the tables, new ones in the shared folder
    serve.
    """
    store_dir = store_dir or new_shared_folder(spark, "nightly-store")
    add_batch(spark, data_dir, store_dir, batch_id)
    return write_tables(spark, store_dir, read_table(spark, data_dir, "gift_catalog"),
                        out_dir or new_shared_folder(spark, "nightly-tables"))
