"""The nightly build: batches in any order, late, twice and run again give the tables of one build."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sightline.plans import follows, gifts, live, recharge, watch
from sightline.sources.tables import read_table
from sightline.streaming import nightly, state_table, tables
from tests.conftest import data_root

ODD = os.path.join(data_root(), "odd")
JOBS = {
    "clean_watch_events": watch.clean_watch_events, "watch_views": watch.watch_views,
    "current_recharge_orders": recharge.current_recharge_orders, "clean_live_sessions": live.clean_live_sessions,
    "gift_ledger": gifts.gift_ledger, "current_follow_edges": follows.current_follow_edges,
}


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """The odd tables, with made-up watch events of unknown actions added."""
    folder = str(tmp_path_factory.mktemp("nightly"))
    for log in [*nightly.LOGS, "gift_catalog"]:
        df = read_table(spark, ODD, log)
        if log == "watch_logs":
            bad = df.orderBy("watch_id", "action").limit(3).withColumn("action", F.lit("ENTER"))
            df = df.unionByName(bad).unionByName(bad)
        df.write.parquet(f"{folder}/{log}.parquet")
    return folder


def test_batches_in_any_order_give_the_tables_of_one_build(spark, source, scratch):
    parts = {log: read_table(spark, source, log).randomSplit([1.0, 1.0, 1.0], seed=5) for log in nightly.LOGS}
    for number in range(3):
        for log in nightly.LOGS:
            if (number, log) != (1, "follows"):  # one batch lacks a log, whose rows come with the last one
                part = parts[log][number]
                if (number, log) == (2, "follows"):
                    part = part.unionByName(parts[log][1])
                part.write.parquet(f"{scratch}/batch-{number}/{log}.parquet")
    store, out = scratch + "/store", scratch + "/tables"
    catalog = read_table(spark, source, "gift_catalog")
    for number in (2, 0, 2):  # one of them is run again
        nightly.add_batch(spark, f"{scratch}/batch-{number}", store, number)
    nightly.write_tables(spark, store, catalog, out)
    nightly.add_batch(spark, f"{scratch}/batch-1", store, 1)
    report = {r.table_name: r for r in nightly.write_tables(spark, store, catalog, out).collect()}
    for name, job in JOBS.items():
        whole = job(spark, source)
        written = spark.read.parquet(f"{out}/{name}")
        assert written.dtypes == whole.dtypes
        assert rows(written) == rows(whole), name
        assert report[name].n_rows == whole.count()
        assert report[name].n_source_rows == read_table(spark, source, nightly.TABLES[name].log).count()
        assert report[name].n_quarantined == (3 if name == "clean_watch_events" else 0)
    known = {r.gift_id for r in catalog.collect()}
    sent = {r.gift_id for r in read_table(spark, source, "gift_sends").select("gift_id").distinct().collect()}
    assert {r.gift_id for r in spark.read.parquet(f"{out}/{nightly.UNKNOWN_GIFTS}").collect()} == sent - known
    # The same rows in another batch only count as source rows.
    nightly.add_batch(spark, f"{scratch}/batch-0", store, 7)
    again = {r.table_name: r for r in nightly.write_tables(spark, store, catalog, out).collect()}
    assert {n: (r.n_rows, r.n_quarantined) for n, r in again.items()} == {
        n: (r.n_rows, r.n_quarantined) for n, r in report.items()}
    assert all(again[n].n_source_rows > report[n].n_source_rows for n in JOBS)


@pytest.mark.parametrize("name", ["clean_watch_events", "gift_ledger"])
def test_whole_rows_are_shuffled_only_when_merged(spark, source, name):
    table = nightly.TABLES[name]
    state = table.fold(read_table(spark, source, table.log))
    assert "Exchange" not in state._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in table.merge(state)._jdf.queryExecution().executedPlan().toString()


def test_empty_logs_give_rows_with_zeros(spark, tmp_path):
    for log in [*nightly.LOGS, "gift_catalog"]:
        pq.write_table(pq.read_table(os.path.join(ODD, f"{log}.parquet")).slice(0, 0), tmp_path / f"{log}.parquet")
    got = {tuple(r) for r in nightly.nightly_table_build(spark, str(tmp_path)).collect()}
    assert got == {(name, 0, 0, 0) for name in JOBS}


def test_stream_goes_on_in_a_compacted_table(spark, scratch):
    """Stopped, compacted and started again with the same checkpoint, a stream loses and doubles no rows."""
    orders = read_table(spark, ODD, "recharges").repartition(4)
    first, second = orders.randomSplit([1.0, 1.0], seed=2)
    source, old, new = (f"{scratch}/{n}" for n in ("in", "old", "new"))
    first.write.parquet(source)
    tables.stream_recharge_orders(spark, source, old, scratch + "/checkpoint").awaitTermination()
    state_table.compact(spark, old, new, recharge.merge_order_states)
    second.write.mode("append").parquet(source)
    tables.stream_recharge_orders(spark, source, new, scratch + "/checkpoint").awaitTermination()
    assert rows(tables.read_recharge_orders(spark, new)) == rows(recharge.current_orders_of(orders))
