"""Scores of next month's payers: they rank well, and rows from that month on never change them."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from sightline.plans import forecast, watch
from sightline.plans.recharge import current_orders_of
from sightline.sources.tables import read_table
from tests.conftest import data_root

TIMES = {"accounts": "registered_at", "recharges": "status_at", "gift_sends": "sent_at", "watch_logs": "event_at"}


def pairs_in_order(rows):
    """Share of pairs of a payer and another account in which the payer scores higher; ties count half."""
    rows = sorted(rows, key=lambda r: r.score)
    below = ahead = 0
    start = 0
    while start < len(rows):
        end = start
        while end < len(rows) and rows[end].score == rows[start].score:
            end += 1
        paid = sum(r.paid for r in rows[start:end])
        others = end - start - paid
        ahead += paid * (below + others / 2)
        below += others
        start = end
    n = sum(r.paid for r in rows)
    return ahead / (n * (len(rows) - n))


def test_payers_score_higher(spark):
    folder = os.path.join(data_root(), "sf0.1")
    rows = forecast.next_month_payer_scores(spark, folder).collect()
    start, end = "timestamp_ntz'2026-05-01'", "timestamp_ntz'2026-06-01'"
    paid = current_orders_of(read_table(spark, folder, "recharges")).filter(f"paid_at >= {start} AND paid_at < {end}")
    known = read_table(spark, folder, "accounts").filter(f"registered_at < {start}").select("user_id")
    assert len(rows) == known.count()
    assert {r.user_id for r in rows if r.paid} == {r.user_id for r in paid.join(known, "user_id").collect()}
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.paid for r in rows) >= 50
    assert pairs_in_order(rows) >= 0.75


def test_later_rows_never_change_a_score(spark, scratch):
    folder = os.path.join(data_root(), "odd")
    for name, time in TIMES.items():
        df = read_table(spark, folder, name)
        earlier = df.filter(F.col(time) < F.lit("2026-05-01").cast("timestamp_ntz"))
        earlier.unionByName(earlier.limit(40)).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    whole = {r.user_id: r for r in forecast.next_month_payer_scores(spark, folder).collect()}
    cut = {r.user_id: r for r in forecast.next_month_payer_scores(spark, scratch).collect()}
    assert {u: r.score for u, r in whole.items()} == {u: r.score for u, r in cut.items()}
    assert any(r.paid for r in whole.values()) and not any(r.paid for r in cut.values())


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_viewer_load_beats_last_week(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = {r.hour_start: r for r in forecast.viewer_load_forecast(spark, data_dir).collect()}
    assert sorted(got) == [forecast.NEXT_WEEK + datetime.timedelta(hours=h) for h in range(168)]
    true = {r.hour_start: r.n_open for r in watch.hourly_concurrent_viewers(spark, data_dir).collect()}
    assert all(r.n_open == true.get(hour, 0) and r.forecast >= 0 for hour, r in got.items())
    week = datetime.timedelta(weeks=1)
    if sum(r.n_open for r in got.values()) >= 5 * 168:
        assert (sum(abs(r.forecast - r.n_open) for r in got.values())
                <= 0.9 * sum(abs(true.get(hour - week, 0) - r.n_open) for hour, r in got.items()))


def test_viewer_load_ignores_later_rows(spark, scratch):
    folder = os.path.join(data_root(), "odd")
    read_table(spark, folder, "watch_logs").filter(
        F.col("logged_at") < F.lit(forecast.NEXT_WEEK).cast("timestamp_ntz")).write.parquet(f"{scratch}/watch_logs.parquet")
    whole, cut = (forecast.viewer_load_forecast(spark, f).collect() for f in (folder, scratch))
    assert {r.hour_start: r.forecast for r in whole} == {r.hour_start: r.forecast for r in cut}


def test_steady_growth_goes_on(spark, scratch):
    """Made-up viewings: 200 open at each hour nine weeks ago, and 3% more every week."""
    first = F.lit(forecast.NEXT_WEEK).cast("timestamp_ntz")
    at = F.timestamp_add("HOUR", F.col("hour") - 9 * 168, first)
    views = spark.range(10 * 168).select(F.col("id").cast("int").alias("hour")).select(
        at.alias("at"), F.explode(F.sequence(F.lit(1), F.round(200 * F.pow(F.lit(1.03), F.floor(F.col("hour") / 168))).cast("int"))))
    views = views.withColumn("watch_id", F.xxhash64("at", "col"))
    log = {"user_id": "1L", "device_id": "'d'", "streamer_id": "1L", "session_id": "1L", "platform": "'web'",
           "client_ver": "'1'"}
    events = [views.select("watch_id", F.lit(action).alias("action"), *[F.expr(v).alias(c) for c, v in log.items()],
                           F.timestamp_add("MINUTE", F.lit(minute), F.col("at")).alias("event_at"),
                           F.timestamp_add("MINUTE", F.lit(minute), F.col("at")).alias("logged_at"))
              for action, minute in (("enter", -1), ("leave", 1))]
    events[0].unionByName(events[1]).write.parquet(f"{scratch}/watch_logs.parquet")
    rows = forecast.viewer_load_forecast(spark, scratch).collect()
    assert len(rows) == 168 and all(abs(r.forecast - r.n_open) <= 0.1 * r.n_open and r.n_open > 200 for r in rows)
