"""Job semantics on small hand-built rows with the awkward cases."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from sightline.functions.columns import micros_between
from sightline.plans import explore, follows, recharge, watch
from sightline.plans.sql_runner import run_sql
from tests.conftest import data_root

T0 = dt.datetime(2026, 3, 1, 12, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


WATCH_SCHEMA = ("watch_id bigint, action string, user_id bigint, device_id string, streamer_id bigint, "
                "session_id bigint, event_at timestamp_ntz, logged_at timestamp_ntz, platform string, "
                "client_ver string")


def test_viewings_pair_events_with_fallbacks(spark):
    # Made-up watch events for the test.
    rows = [
        (1, "enter", None, "d1", 7, None, at(0), at(0), "ios", None),      # guest enter, no session
        (1, "leave", 42, "d1", 7, 500, at(10), at(10), "ios", None),       # leave names a session
        (1, "leave", 42, "d1", 7, 500, at(10), at(10), "ios", None),       # copy
        (2, "leave", 43, "d2", 8, 501, at(5), at(5), "web", None),         # leave only
        (3, "enter", 44, "d3", 9, 502, at(20), at(20), "android", "1.0"),
        (3, "leave", 44, "d3", 9, 502, at(19), at(21), "android", "1.0"),  # leave before enter
    ]
    views = {r.watch_id: r for r in watch.watch_views_of(spark.createDataFrame(rows, WATCH_SCHEMA)).collect()}
    assert (views[1].user_id, views[1].session_id, views[1].watch_seconds, views[1].complete) == \
        (None, 500, 600.0, True)
    assert (views[2].user_id, views[2].enter_at, views[2].watch_seconds, views[2].complete) == \
        (43, None, None, False)
    assert (views[3].watch_seconds, views[3].complete) == (None, True)


def test_favorite_streamer_ties_go_to_the_lower_id(spark, scratch):
    # Made-up viewings: 0.1 s and 0.2 s of streamer 5, 0.3 s of streamer 3.
    rows = [(n, action, 1, "d", streamer, None, at(n) + dt.timedelta(microseconds=after), at(n), "ios", None)
            for n, streamer, length in [(1, 5, 100_000), (2, 5, 200_000), (3, 3, 300_000)]
            for action, after in [("enter", 0), ("leave", length)]]
    spark.createDataFrame(rows, WATCH_SCHEMA).write.parquet(os.path.join(scratch, "watch_logs.parquet"))
    (best,) = watch.viewer_favorite_streamer(spark, scratch).collect()
    assert (best.streamer_id, best.watch_seconds, best.share) == (3, 0.3, 0.5)


def test_durations_do_not_depend_on_the_session_time_zone(spark):
    # In New York, 2026-03-08 has no time from 02:00 to 03:00.
    rows = [(dt.datetime(2026, 3, 8, 1, 30), dt.datetime(2026, 3, 8, 3, 30, 0, 1)),
            (dt.datetime(2026, 3, 8, 2, 15), dt.datetime(2026, 3, 8, 2, 45)), (at(5), at(0))]
    times = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in times.select(micros_between("a", "b")).collect()]
            assert got == [7_200_000_001, 1_800_000_000, -300_000_000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_follow_edges_unfollow_wins_ties_and_refollow_restarts(spark):
    schema = "user_id bigint, streamer_id bigint, action string, acted_at timestamp_ntz, source string"
    # Made-up follow actions for the test.
    rows = [
        (1, 10, "follow", at(0), None), (1, 10, "unfollow", at(0), None),    # tie: unfollow is later
        (2, 10, "follow", at(0), None), (2, 10, "follow", at(5), None),      # repeated follows
        (3, 10, "follow", at(0), "room"), (3, 10, "unfollow", at(3), None),
        (3, 10, "follow", at(7), None), (3, 10, "follow", at(9), None),      # re-follow
        (4, 10, "Follow", at(1), None),                                      # not an exact action
    ]
    edges = {(r.user_id, r.streamer_id): r.followed_at
             for r in follows.follow_edges_of(spark.createDataFrame(rows, schema)).collect()}
    assert edges == {(2, 10): at(0), (3, 10): at(7)}


def test_order_state_uses_lifecycle_order_and_folds_channel(spark):
    schema = ("order_no string, user_id bigint, status string, amount decimal(12,2), coins bigint, "
              "pay_channel string, platform string, status_at timestamp_ntz")
    # Made-up payment orders for the test.
    rows = [
        ("A", 1, "paid", Decimal("10.00"), 100, " CARD\t", None, at(0)),
        ("A", 1, "created", Decimal("10.00"), 100, "card", "ios", at(0)),             # same instant, created first
        ("A", 1, "refunded", Decimal("10.00"), 100, "card", "ios", at(60)),
        ("B", 2, "created", Decimal("5.00"), 50, "Wallet", "web", at(1)),
        ("C", 3, "paid", Decimal("7.50"), 75, "bank_transfer", None, at(2)),          # created row missing
    ]
    df = spark.createDataFrame(rows, schema)
    orders = {r.order_no: r for r in recharge.current_orders_of(df).collect()}
    assert (orders["A"].status, orders["A"].pay_channel, orders["A"].platform) == ("refunded", "card", "ios")
    assert (orders["A"].created_at, orders["A"].paid_at, orders["A"].refunded_at) == (at(0), at(0), at(60))
    assert (orders["B"].status, orders["B"].pay_channel, orders["B"].paid_at) == ("created", "wallet", None)
    assert (orders["C"].status, orders["C"].created_at) == ("paid", None)


def test_sql_runner_binds_parameters_and_switches_folders(spark):
    small = os.path.join(data_root(), "sf0.001")
    larger = os.path.join(data_root(), "sf0.01")
    sql = "SELECT COUNT(*) AS n FROM IDENTIFIER(:table) WHERE o_orderkey > :low"
    n_small = run_sql(spark, small, sql, {"table": "orders", "low": 100}).first().n
    n_larger = run_sql(spark, larger, sql, {"table": "orders", "low": 100}).first().n

    def direct(folder):
        return spark.read.parquet(os.path.join(folder, "orders.parquet")).filter("o_orderkey > 100").count()

    assert (n_small, n_larger) == (direct(small), direct(larger))
    assert n_small < n_larger
    assert explore.revenue_by_region_month(spark, small).count() > 0


def test_approximate_counts_stay_within_bounds(spark):
    folder = os.path.join(data_root(), "sf0.01")
    exact = {r.day: r for r in watch.daily_active_viewers(spark, folder).collect()}
    approx = {r.day: r for r in watch.approx_daily_active_viewers(spark, folder).collect()}
    assert set(exact) == set(approx)

    def ok(estimate, truth):
        return abs(estimate - truth) <= (2 if truth < 40 else 0.05 * truth)

    for day, row in approx.items():
        assert ok(row.n_users, exact[day].n_users)
        assert ok(row.n_guest_devices, exact[day].n_guest_devices)


def test_approximate_quantiles_have_bounded_rank_error(spark):
    import math
    folder = os.path.join(data_root(), "sf0.01")
    views = watch.watch_views(spark, folder).filter(F.col("watch_seconds").isNotNull())
    values = {}
    for r in views.select("streamer_id", "watch_seconds").collect():
        values.setdefault(r.streamer_id, []).append(r.watch_seconds)
    for r in watch.approx_watch_time_quantiles(spark, folder).collect():
        ordered = sorted(values[r.streamer_id])
        n = len(ordered)
        assert r.n_views == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)


def test_approximate_distinct_gifters_within_bounds(spark):
    from sightline.plans import gifts
    folder = os.path.join(data_root(), "sf0.01")
    exact = {(r.streamer_id, r.month): (r.n, r.coins) for r in
             gifts.transactions_of(spark.read.parquet(os.path.join(folder, "gift_sends.parquet")))
             .groupBy("streamer_id", F.substring(F.col("sent_at").cast("date").cast("string"), 1, 7).alias("month"))
             .agg(F.count_distinct("sender_id").alias("n"), F.sum("coins").alias("coins")).collect()}
    approx = {(r.streamer_id, r.month): (r.n_senders, r.coins)
              for r in gifts.approx_distinct_gifters_monthly(spark, folder).collect()}
    assert set(approx) == set(exact)
    for key, (estimate, coins) in approx.items():
        truth, exact_coins = exact[key]
        assert coins == exact_coins
        assert abs(estimate - truth) <= (2 if truth < 40 else 0.05 * truth)


def test_sql_report_written_round_trip(spark, scratch):
    from sightline.plans.sql_runner import GIFT_CHANNEL_REPORT_SQL, run_sql_report_to
    folder = os.path.join(data_root(), "odd")
    args = {"since": dt.datetime(2026, 3, 1)}
    out = os.path.join(scratch, "report")
    result = run_sql_report_to(spark, folder, GIFT_CHANNEL_REPORT_SQL, out, args)
    written = spark.read.parquet(out)
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    assert sorted(map(tuple, written.collect()), key=key) == sorted(map(tuple, result.collect()), key=key)
    csv_out = os.path.join(scratch, "report_csv")
    run_sql_report_to(spark, folder, GIFT_CHANNEL_REPORT_SQL, csv_out, args, fmt="csv")
    assert spark.read.option("header", True).csv(csv_out).count() == written.count()


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_guest_device_reuse_finds_later_logins_only(spark, scratch):
    day2 = dt.timedelta(days=1)
    # Made-up watch events for the test.
    rows = [
        (1, "enter", None, "g1", 7, 1, at(0), at(0), "ios", None),           # g1 guest, day 1
        (1, "enter", None, "g1", 7, 1, at(0), at(0), "ios", None),           # copy
        (2, "enter", None, "g1", 7, 1, at(0) + day2, at(0) + day2, "ios", None),
        (3, "enter", 50, "g1", 7, 1, at(-5), at(-5), "ios", None),           # login before: ignored
        (4, "enter", 52, "g1", 7, 1, at(30), at(30), "ios", None),           # tied first logins after
        (5, "enter", 51, "g1", 7, 1, at(30), at(30), "ios", None),
        (6, "enter", None, "g2", 8, 2, at(0), at(0), "web", None),           # g2 guest on two days,
        (6, "leave", None, "g2", 8, 2, at(0) + day2, at(0) + day2, "web", None),  # never logs in
        (7, "enter", None, "g3", 9, 3, at(0), at(0), "pc", None),            # g3 one day only
        (8, "enter", 60, "g3", 9, 3, at(9), at(9), "pc", None),
    ]
    _write(spark, scratch, "watch_logs", rows, WATCH_SCHEMA)
    got = {r.device_id: r for r in watch.guest_device_reuse(spark, scratch).collect()}
    assert set(got) == {"g1", "g2"}
    g1, g2 = got["g1"], got["g2"]
    assert (g1.n_guest_days, g1.n_guest_views, g1.first_guest_at, g1.last_guest_at) == \
        (2, 2, at(0), at(0) + day2)
    assert (g1.logged_in_later, g1.first_login_at, g1.first_login_user_id) == (True, at(30), 51)
    assert (g2.n_guest_days, g2.n_guest_views, g2.logged_in_later, g2.first_login_user_id) == (2, 1, False, None)


def test_robot_activity_share_counts_each_source_once(spark, scratch):
    from sightline.plans import engagement
    # Made-up accounts and activity for the test.
    _write(spark, scratch, "accounts", [(1, "normal"), (2, "robot"), (3, "test"), (4, "official")],
           "user_id bigint, account_type string")
    _write(spark, scratch, "watch_logs", [
        (10, "enter", 1, "d1", 7, 1, at(0), at(0), "ios", None),
        (10, "leave", 1, "d1", 7, 1, at(5), at(5), "ios", None),
        (11, "enter", 2, "d2", 7, 1, at(0), at(0), "ios", None),
        (11, "enter", 2, "d2", 7, 1, at(0), at(0), "ios", None),              # copy
        (12, "enter", None, "d3", 7, 1, at(0), at(0), "web", None),          # guest is not automated
        (13, "enter", 99, "d4", 7, 1, at(0), at(0), "web", None),            # unknown user
    ], WATCH_SCHEMA)
    _write(spark, scratch, "gift_sends", [
        (100, 3, 7, 1, 1, 10, 5, "room", at(1)), (100, 3, 7, 1, 1, 10, 5, "room", at(1)),   # copy
        (101, 1, 7, 1, 1, 1, 150, "room", at(2)),
        (102, 2, 7, None, 2, 1, 0, "pk", at(1) + dt.timedelta(days=1)),                    # free gift only
    ], "txn_id bigint, sender_id bigint, streamer_id bigint, session_id bigint, gift_id bigint, "
       "quantity int, unit_coins int, channel string, sent_at timestamp_ntz")
    _write(spark, scratch, "recharges", [
        ("A", 2, "created", Decimal("6.00"), 60, "card", "ios", at(0)),
        ("A", 2, "paid", Decimal("6.00"), 60, "card", "ios", at(1)),
        ("B", 1, "paid", Decimal("30.00"), 300, "wallet", "ios", at(2)),
        ("C", 3, "created", Decimal("9.00"), 90, "card", "ios", at(3)),                    # never paid
    ], "order_no string, user_id bigint, status string, amount decimal(12,2), coins bigint, "
       "pay_channel string, platform string, status_at timestamp_ntz")
    got = {r.day: r for r in engagement.robot_activity_share_daily(spark, scratch).collect()}
    d1, d2 = T0.date(), T0.date() + dt.timedelta(days=1)
    assert set(got) == {d1, d2}
    r = got[d1]
    assert (r.n_views, r.n_bot_views, r.view_share) == (4, 1, 0.25)
    assert (r.gift_coins, r.bot_gift_coins, r.gift_share) == (200, 50, 0.25)
    assert (r.paid_amount, r.bot_paid_amount, r.paid_share) == (Decimal("36.00"), Decimal("6.00"), 6 / 36)
    r = got[d2]
    assert (r.n_views, r.view_share, r.gift_coins, r.gift_share, r.paid_amount, r.paid_share) == \
        (0, None, 0, None, Decimal("0.00"), None)


GIFT_SCHEMA = ("txn_id bigint, sender_id bigint, streamer_id bigint, session_id bigint, gift_id bigint, "
               "quantity int, unit_coins int, channel string, sent_at timestamp_ntz")
SESSION_SCHEMA = ("session_id bigint, streamer_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
                  "category string, device string, title string")


def test_session_gift_revenue_handles_unclosed_empty_and_giftless_shows(spark, scratch):
    from sightline.plans import gifts
    # Made-up shows and gifts for the test.
    _write(spark, scratch, "live_sessions", [
        (1, 7, at(0), at(120), "music", "ios", None),
        (1, 7, at(0), at(120), "music", "ios", None),        # copy
        (2, 7, at(200), None, "music", "ios", None),          # unclosed
        (3, 8, at(0), at(0), "talk", "web", None),            # zero length
        (4, 8, at(10), at(5), "talk", "web", None),           # ends before it starts, no gifts
    ], SESSION_SCHEMA)
    _write(spark, scratch, "gift_sends", [
        (100, 1, 7, 1, 1, 10, 5, "room", at(1)), (100, 1, 7, 1, 1, 10, 5, "room", at(1)),   # copy
        (101, 1, 7, 1, 1, 2, 25, "room", at(2)),
        (102, 2, 7, 1, 1, 1, 100, "room", at(3)),
        (103, 2, 7, 2, 1, 1, 30, "room", at(201)),
        (104, 3, 8, 3, 1, 1, 10, "room", at(0)),
        (105, 3, 8, None, 1, 1, 999, "profile", at(0)),        # off air
        (106, 3, 8, 99, 1, 1, 999, "room", at(0)),             # unknown show
    ], GIFT_SCHEMA)
    got = {r.session_id: r for r in gifts.session_gift_revenue(spark, scratch).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert (got[1].live_hours, got[1].n_txn, got[1].n_senders, got[1].coins, got[1].coins_per_live_hour) == \
        (2.0, 3, 2, 200, 100.0)
    assert (got[2].live_hours, got[2].coins, got[2].coins_per_live_hour) == (None, 30, None)
    assert (got[3].live_hours, got[3].coins, got[3].coins_per_live_hour) == (0.0, 10, None)
    assert (got[4].live_hours, got[4].n_txn, got[4].n_senders, got[4].coins) == (None, 0, 0, 0)


def test_gifter_retention_needs_the_very_next_month(spark, scratch):
    from sightline.plans import gifts

    def sent(txn, sender, month):
        return (txn, sender, 7, None, 1, 1, 10, "room", dt.datetime(2026, month, 15))

    # Made-up gifts for the test: sender 1 skips April, sender 2 sends every month,
    # sender 3 only in May, the last month.
    _write(spark, scratch, "gift_sends", [
        sent(1, 1, 3), sent(2, 1, 3), sent(3, 1, 5),
        sent(4, 2, 3), sent(5, 2, 4), sent(6, 2, 5),
        sent(7, 3, 5),
    ], GIFT_SCHEMA)
    got = {r.month: (r.n_senders, r.n_retained, r.retention)
           for r in gifts.gifter_retention_monthly(spark, scratch).collect()}
    assert got == {"2026-03": (2, 1, 0.5), "2026-04": (1, 1, 1.0)}


def test_engagement_funnel_combines_flags_per_user_and_month(spark, scratch):
    from sightline.plans import engagement
    april = dt.datetime(2026, 4, 2)
    # Made-up activity for the test: user 1 watches, gifts and pays in March; user 2 watches in
    # March and gifts in April; user 3 pays without watching; a guest watches.
    _write(spark, scratch, "watch_logs", [
        (1, "enter", 1, "d1", 7, 1, at(0), at(0), "ios", None),
        (1, "leave", 1, "d1", 7, 1, at(5), at(5), "ios", None),
        (2, "enter", 2, "d2", 7, 1, at(0), at(0), "ios", None),
        (3, "enter", None, "d3", 7, 1, at(0), at(0), "web", None),
    ], WATCH_SCHEMA)
    _write(spark, scratch, "gift_sends", [
        (100, 1, 7, 1, 1, 1, 10, "room", at(1)), (101, 1, 7, 1, 1, 1, 10, "room", at(2)),
        (102, 2, 7, None, 1, 1, 10, "room", april),
    ], GIFT_SCHEMA)
    _write(spark, scratch, "recharges", [
        ("A", 1, "paid", Decimal("6.00"), 60, "card", "ios", at(3)),
        ("B", 3, "created", Decimal("6.00"), 60, "card", "ios", at(3)),
        ("B", 3, "paid", Decimal("6.00"), 60, "card", "ios", at(4)),
        ("C", 2, "created", Decimal("9.00"), 90, "card", "ios", at(4)),            # never paid
    ], "order_no string, user_id bigint, status string, amount decimal(12,2), coins bigint, "
       "pay_channel string, platform string, status_at timestamp_ntz")
    got = {r.month: tuple(r)[1:] for r in engagement.monthly_engagement_funnel(spark, scratch).collect()}
    assert got == {"2026-03": (2, 1, 2, 1, 1, 1), "2026-04": (0, 1, 0, 0, 0, 0)}


def test_spender_tiers_cut_at_lower_bounds_and_free_months(spark, scratch):
    from sightline.plans import gifts

    def sent(txn, sender, coins, month):
        return (txn, sender, 7, None, 1, 1, coins, "room", dt.datetime(2026, month, 10))

    # Made-up gifts for the test: senders at 99, 100 (two sends), 999 and 1000 coins in March,
    # and only free gifts in April.
    _write(spark, scratch, "gift_sends", [
        sent(1, 1, 99, 3), sent(2, 2, 60, 3), sent(3, 2, 40, 3), sent(3, 2, 40, 3),
        sent(4, 3, 999, 3), sent(5, 4, 1000, 3), sent(6, 5, 0, 4), sent(7, 6, 0, 4),
    ], GIFT_SCHEMA)
    got = {(r.month, r.tier): (r.tier_no, r.n_senders, r.coins, r.coin_share)
           for r in gifts.spender_tiers_monthly(spark, scratch, bounds=(100, 1000)).collect()}
    assert got == {("2026-03", "0-99"): (0, 1, 99, 99 / 2198),
                   ("2026-03", "100-999"): (1, 2, 1099, 1099 / 2198),
                   ("2026-03", "1000+"): (2, 1, 1000, 1000 / 2198),
                   ("2026-04", "0-99"): (0, 2, 0, None)}
