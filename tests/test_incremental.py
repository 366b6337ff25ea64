"""Incremental loads: restart safety, idempotent batches, late updates and
partition-only overwrites."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sightline.plans import engagement, follows, kpi, live, publish, recharge, watch
from sightline.sources.tables import read_table
from sightline.streaming import tables
from sightline.streaming.watch_events import read_clean_watch_events, start_clean_watch_events
from tests.conftest import data_root

ODD = os.path.join(data_root(), "odd")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _write_chunks(frame: pd.DataFrame, schema: pa.Schema, folder: str, chunks, start: int = 0):
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(chunks, start=start):
        table = pa.Table.from_pandas(part.reset_index(drop=True), schema=schema, preserve_index=False)
        pq.write_table(table, os.path.join(folder, f"part-{i:03d}.parquet"))


def _arrow(name: str):
    table = pq.read_table(os.path.join(ODD, f"{name}.parquet"))
    return table.to_pandas(timestamp_as_object=False), table.schema


def test_clean_watch_event_stream_restarts_without_loss_or_doubles(spark, scratch):
    frame, schema = _arrow("watch_logs")
    # A made-up row with an unknown action, to be quarantined.
    bad = frame.iloc[[0]].copy()
    bad["action"] = "ENTER"
    frame = pd.concat([frame, bad]).sort_values("logged_at", kind="stable")
    parts = [frame.iloc[k * len(frame) // 4:(k + 1) * len(frame) // 4] for k in range(4)]
    source, clean, quarantine, ckpt = (os.path.join(scratch, n) for n in ("src", "clean", "quar", "ckpt"))
    _write_chunks(frame, schema, source, parts[:2])
    for q in start_clean_watch_events(spark, source, clean, quarantine, ckpt):
        q.awaitTermination()
    _write_chunks(frame, schema, source, parts[2:], start=2)
    for _ in range(2):  # the second run finds nothing new and must change nothing
        for q in start_clean_watch_events(spark, source, clean, quarantine, ckpt):
            q.awaitTermination()
    expected = watch.clean_watch_events(spark, ODD)
    got = read_clean_watch_events(spark, clean)
    assert got.count() == expected.count()
    assert _rows(got.select(*expected.columns)) == _rows(expected)
    assert spark.read.parquet(quarantine).count() == 1


def test_clean_watch_event_stream_keeps_rows_that_come_a_month_late(spark, scratch):
    frame, schema = _arrow("watch_logs")
    month = frame["logged_at"].dt.month
    last = frame[month == month.max()]
    parts = [last.iloc[:len(last) // 2], last.iloc[len(last) // 2:], frame[month != month.max()]]
    source, clean, quarantine, ckpt = (os.path.join(scratch, n) for n in ("src", "clean", "quar", "ckpt"))
    for number, part in enumerate(parts):
        _write_chunks(frame, schema, source, [part], start=number)
        for q in start_clean_watch_events(spark, source, clean, quarantine, ckpt):
            q.awaitTermination()
    expected = watch.clean_watch_events(spark, ODD)
    assert _rows(read_clean_watch_events(spark, clean).select(*expected.columns)) == _rows(expected)


def test_two_order_streams_feed_one_table(spark, scratch):
    frame, schema = _arrow("recharges")
    table_dir = os.path.join(scratch, "orders")
    for number in range(2):
        source = os.path.join(scratch, f"source-{number}")
        _write_chunks(frame, schema, source, [frame.iloc[number::2]])
        for _ in range(2):  # the second run finds nothing new
            tables.stream_recharge_orders(spark, source, table_dir, os.path.join(scratch, f"ckpt-{number}")).awaitTermination()
    expected = recharge.current_orders_of(read_table(spark, ODD, "recharges"))
    assert _rows(tables.read_recharge_orders(spark, table_dir)) == _rows(expected)


def test_recharge_upserts_are_idempotent_and_order_free(spark, scratch):
    rows = read_table(spark, ODD, "recharges")
    parts = rows.randomSplit([1.0, 1.0, 1.0], seed=7)
    table_dir = os.path.join(scratch, "orders")
    for batch_id, part in reversed(list(enumerate(parts))):
        tables.upsert_recharge_batch(part, table_dir, batch_id)
    expected = _rows(recharge.current_orders_of(rows))
    assert _rows(tables.read_recharge_orders(spark, table_dir)) == expected
    tables.upsert_recharge_batch(parts[1], table_dir, 1)      # rerun after a stop
    tables.upsert_recharge_batch(parts[1], table_dir, 99)     # the same rows again as a new batch
    assert _rows(tables.read_recharge_orders(spark, table_dir)) == expected


def test_recharge_stream_restart(spark, scratch):
    frame, schema = _arrow("recharges")
    parts = [frame.iloc[k::3] for k in range(3)]
    source, table_dir, ckpt = (os.path.join(scratch, n) for n in ("src", "orders", "ckpt"))
    _write_chunks(frame, schema, source, parts[:1])
    tables.stream_recharge_orders(spark, source, table_dir, ckpt, max_files_per_trigger=1).awaitTermination()
    _write_chunks(frame, schema, source, parts[1:], start=1)
    tables.stream_recharge_orders(spark, source, table_dir, ckpt, max_files_per_trigger=1).awaitTermination()
    expected = recharge.current_orders_of(read_table(spark, ODD, "recharges"))
    assert _rows(tables.read_recharge_orders(spark, table_dir)) == _rows(expected)


def test_follow_actions_merge_into_edges(spark, scratch):
    actions = read_table(spark, ODD, "follows")
    table_dir = os.path.join(scratch, "edges")
    for batch_id, part in enumerate(actions.randomSplit([1.0, 2.0, 1.0], seed=3)):
        tables.merge_follow_batch(part, table_dir, batch_id)
    expected = _rows(follows.follow_edges_of(actions))
    assert _rows(tables.read_follow_edges(spark, table_dir)) == expected
    tables.merge_follow_batch(actions, table_dir, 7)
    assert _rows(tables.read_follow_edges(spark, table_dir)) == expected


def test_follow_merge_handles_late_unfollow(spark, scratch):
    schema = "user_id bigint, streamer_id bigint, action string, acted_at timestamp_ntz, source string"
    t = F.lit("2026-03-01 00:00:00").cast("timestamp_ntz")
    first = spark.createDataFrame([(1, 9, "follow", None, None), (1, 9, "follow", None, None)], schema) \
        .withColumn("acted_at", F.timestamp_add("HOUR", F.monotonically_increasing_id() % 2 * 5, t))
    late = spark.createDataFrame([(1, 9, "unfollow", None, None)], schema) \
        .withColumn("acted_at", F.timestamp_add("HOUR", F.lit(2), t))
    table_dir = os.path.join(scratch, "edges")
    tables.merge_follow_batch(first, table_dir, 0)
    tables.merge_follow_batch(late, table_dir, 1)
    assert _rows(tables.read_follow_edges(spark, table_dir)) == \
        _rows(follows.follow_edges_of(first.unionByName(late)))


def test_viewing_stream_restart(spark, scratch):
    frame, schema = _arrow("watch_logs")
    frame = frame.sort_values("logged_at", kind="stable")
    parts = [frame.iloc[k * len(frame) // 3:(k + 1) * len(frame) // 3] for k in range(3)]
    source, table_dir, ckpt = (os.path.join(scratch, n) for n in ("src", "views", "ckpt"))
    _write_chunks(frame, schema, source, parts[:2])
    tables.stream_viewings(spark, source, table_dir, ckpt, max_files_per_trigger=1).awaitTermination()
    _write_chunks(frame, schema, source, parts[2:], start=2)
    tables.stream_viewings(spark, source, table_dir, ckpt).awaitTermination()
    expected = watch.watch_views_of(read_table(spark, ODD, "watch_logs"))
    assert _rows(tables.read_viewings(spark, table_dir)) == _rows(expected)


def test_later_leave_updates_viewing(spark, scratch):
    logs = read_table(spark, ODD, "watch_logs")
    table_dir = os.path.join(scratch, "views")
    tables.update_viewing_batch(logs.filter(F.col("action") == "enter"), table_dir, 0)
    opened = tables.read_viewings(spark, table_dir)
    assert opened.filter(F.col("leave_at").isNotNull()).count() == 0
    tables.update_viewing_batch(logs.filter(F.col("action") != "enter"), table_dir, 1)
    assert _rows(tables.read_viewings(spark, table_dir)) == _rows(watch.watch_views_of(logs))


PARTITIONED = [
    (publish.publish_daily_active_viewers, "day", "watch_logs", "event_at", []),
    (publish.publish_daily_gift_revenue, "day", "gift_sends", "sent_at", []),
    (publish.publish_daily_recharge_revenue, "day", "recharges", "status_at", []),
    (publish.publish_streamer_monthly_settlement, "month", "gift_sends", "sent_at", ["streamers"]),
]


@pytest.mark.parametrize("write, part, table, time, others", PARTITIONED, ids=lambda v: getattr(v, "__name__", None))
def test_rerun_replaces_only_the_parts_it_computes(spark, scratch, write, part, table, time, others):
    """A rerun over half the rows of one day or month changes that part's values and no others."""
    out, subset = os.path.join(scratch, "out"), os.path.join(scratch, "subset")
    columns = write(spark, ODD, out).columns
    before = spark.read.parquet(out).select(*columns)
    rows = read_table(spark, ODD, table)
    label = F.substring(F.col(time).cast("date").cast("string"), 1, 10 if part == "day" else 7)
    one = rows.groupBy(label.alias("p")).count().filter("p is not null").orderBy(F.desc("count"), "p").first()["p"]
    (rows.filter(label == one).orderBy(*rows.columns).limit(rows.filter(label == one).count() // 2)
     .write.parquet(os.path.join(subset, f"{table}.parquet")))
    for other in others:
        read_table(spark, ODD, other).write.parquet(os.path.join(subset, f"{other}.parquet"))
    here = F.col(part).cast("string") == one
    old_here, old_others = _rows(before.filter(here)), _rows(before.filter(~here))
    expected = _rows(write(spark, subset, out).filter(here))
    after = spark.read.parquet(out).select(*columns)
    assert _rows(after.filter(here)) == expected != old_here
    assert _rows(after.filter(~here)) == old_others


@pytest.mark.parametrize("write, job", [
    (publish.publish_clean_live_sessions, live.clean_live_sessions),
    (publish.publish_current_recharge_orders, recharge.current_recharge_orders),
    (publish.publish_watch_views, watch.watch_views),
    (publish.publish_streamer_scorecard_monthly, engagement.streamer_scorecard_monthly),
    (publish.publish_daily_kpi_report, kpi.daily_kpi_report),
    (publish.publish_current_follow_edges, follows.current_follow_edges),
], ids=lambda v: v.__name__)
def test_whole_tables_are_written(spark, scratch, write, job):
    write(spark, ODD, scratch + "/out")
    expected = job(spark, ODD)
    written = spark.read.parquet(scratch + "/out")
    assert _rows(written.select(*[F.col(c).cast(t) for c, t in expected.dtypes])) == _rows(expected)


def test_clean_watch_events_and_quarantine_hold_all_rows(spark, scratch):
    publish.publish_clean_watch_events(spark, ODD, scratch + "/clean", scratch + "/quarantine")
    logs = read_table(spark, ODD, "watch_logs")
    unknown = logs.filter("action is null or action not in ('enter', 'leave')")
    assert _rows(spark.read.parquet(scratch + "/quarantine").select(*logs.columns)) == _rows(unknown)
    assert _rows(spark.read.parquet(scratch + "/clean").select(*logs.columns)) == _rows(logs.subtract(unknown))


def test_gift_ledger_lists_unknown_gifts(spark, scratch):
    ledger_dir, unknown_dir = os.path.join(scratch, "ledger"), os.path.join(scratch, "unknown")
    publish.publish_gift_ledger(spark, ODD, ledger_dir, unknown_dir)
    unknown = {r.gift_id for r in spark.read.parquet(unknown_dir).collect()}
    catalog = {r.gift_id for r in read_table(spark, ODD, "gift_catalog").collect()}
    sent = {r.gift_id for r in read_table(spark, ODD, "gift_sends").select("gift_id").distinct().collect()}
    assert unknown == sent - catalog


def test_partitioned_write_splits_a_hot_partition_and_keeps_every_row(spark, scratch):
    import glob
    from sightline.sources.sinks import write_replacing_partitions
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "1m")
    try:
        n = 2_000_000
        day = F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise((F.col("id") % 3).cast("string"))
        df = spark.range(n).select(day.alias("day"), (F.col("id") * 7).alias("v"))
        out = os.path.join(scratch, "t")
        write_replacing_partitions(df, out, ["day"])
    finally:
        spark.conf.set(key, before)
    assert len(glob.glob(os.path.join(out, "day=hot", "*.parquet"))) > 1
    written = spark.read.parquet(out)
    assert written.count() == n
    assert written.agg(F.sum("v")).first()[0] == 7 * n * (n - 1) // 2


def test_compacted_tables_read_the_same_and_keep_merging(spark, scratch):
    cases = [
        ("recharges", tables.upsert_recharge_batch, tables.read_recharge_orders, tables.compact_recharge_orders,
         recharge.current_orders_of),
        ("follows", tables.merge_follow_batch, tables.read_follow_edges, tables.compact_follow_edges,
         follows.follow_edges_of),
        ("watch_logs", tables.update_viewing_batch, tables.read_viewings, tables.compact_viewings,
         watch.watch_views_of),
    ]
    for name, apply_batch, read, compact, whole in cases:
        rows = read_table(spark, ODD, name)
        parts = rows.randomSplit([1.0, 1.0, 1.0], seed=11)
        old_dir, new_dir = os.path.join(scratch, name, "v1"), os.path.join(scratch, name, "v2")
        for batch_id, part in enumerate(parts[:2]):
            apply_batch(part, old_dir, batch_id)
        compact(spark, old_dir, new_dir)
        assert _rows(read(spark, new_dir)) == _rows(read(spark, old_dir)), name
        apply_batch(parts[2], new_dir, 2)
        apply_batch(parts[1], new_dir, 1)      # a replayed batch merges without doubling
        assert _rows(read(spark, new_dir)) == _rows(whole(rows)), name
