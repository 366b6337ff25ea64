"""Jobs that foresee what users will do, learned from earlier months."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.columns import MICROS_PER_HOUR, day_of, micros_between
from sightline.operators.intervals import open_at_each_hour
from sightline.plans.gifts import transactions_of
from sightline.plans.recharge import current_orders_of
from sightline.plans.watch import watch_views_of
from sightline.sources.tables import read_table

NEXT_MONTH = "2026-05"
NEXT_WEEK = datetime.datetime(2026, 5, 18)
WEEK_HOURS = 7 * 24
# Weeks that a forecast is learned from.
PAST_WEEKS = 4


def _month_start(month: str, back: int = 0) -> Column:
    return F.add_months(F.lit(f"{month}-01").cast("date"), -back).cast("timestamp_ntz")


def _size_class(count: Column) -> Column:
    """Number of binary digits of a count; 0 for none."""
    n = F.coalesce(count.cast("bigint"), F.lit(0))
    return F.when(n > 0, F.length(F.bin(n))).otherwise(0)


def _paid_in(orders: DataFrame, since: Column, until: Column) -> DataFrame:
    return orders.filter((F.col("paid_at") >= since) & (F.col("paid_at") < until))


def account_features(accounts: DataFrame, recharges: DataFrame, sends: DataFrame, logs: DataFrame,
                     month: str, back: int = 0) -> DataFrame:
    """What is known of each account at the start of a month (``back`` months before ``month``), in classes.

    Looks at the month before: orders paid and left unpaid, days since the last
    payment, gifts, coins spent, days with views and streamers seen.  Rows from
    the month's start on are never read.
    """
    until, since = _month_start(month, back), _month_start(month, back + 1)

    def recent(time: str) -> Column:
        return (F.col(time) >= since) & (F.col(time) < until)

    orders = current_orders_of(recharges.filter(F.col("status_at") < until))
    paying = orders.groupBy("user_id").agg(
        F.count(F.when(recent("paid_at"), 1)).alias("paid_orders"),
        F.count(F.when(F.col("paid_at").isNull() & recent("created_at"), 1)).alias("unpaid_orders"),
        F.date_diff(day_of(until), day_of(F.max("paid_at"))).alias("days_since_paid"))
    giving = transactions_of(sends.filter(recent("sent_at"))).groupBy(F.col("sender_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("gifts"), F.sum("coins").alias("gift_coins"))
    watching = logs.filter(recent("event_at") & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct(day_of("event_at")).alias("watch_days"), F.count_distinct("streamer_id").alias("streamers"))
    features = ["paid_orders", "unpaid_orders", "days_since_paid", "gifts", "gift_coins", "watch_days", "streamers"]
    known = accounts.filter(F.col("registered_at") < until).groupBy("user_id").agg(
        F.min("registered_at").alias("registered_at"))
    age = F.date_diff(day_of(until), day_of("registered_at"))
    return (known.join(paying, "user_id", "left").join(giving, "user_id", "left").join(watching, "user_id", "left")
            .select("user_id", *[_size_class(F.col(f)).alias(f) for f in features], _size_class(age).alias("age")))


def evidence(features: DataFrame, payers: DataFrame) -> tuple[float, dict[str, dict[int, float]]]:
    """Log-odds of paying, and how much each class of each feature adds to them.

    Only counts are summed, so the result does not depend on the order of rows.
    """
    names = features.columns[1:]
    counts = (features.join(payers.select("user_id", F.lit(1).alias("paid")), "user_id", "left")
              .select(F.coalesce("paid", F.lit(0)).alias("paid"), *names).unpivot("paid", names, "feature", "class")
              .groupBy("feature", "class").agg(F.sum("paid").alias("paid"), F.count(F.lit(1)).alias("n"))
              .collect())  # at most 65 rows for each feature
    first = [r for r in counts if r["feature"] == names[0]]
    paid, rest = sum(r["paid"] for r in first) + 1, sum(r["n"] - r["paid"] for r in first) + 1
    added: dict[str, dict[int, float]] = {name: {} for name in names}
    for r in counts:
        # Half a user of each kind keeps rare classes near the average.
        added[r["feature"]][r["class"]] = math.log(
            (r["paid"] + 0.5) / (paid + 0.5) / ((r["n"] - r["paid"] + 0.5) / (rest + 0.5)))
    return math.log(paid / rest), added


def next_month_payer_scores(spark: SparkSession, data_dir: str, month: str = NEXT_MONTH) -> DataFrame:
    """How likely each account is to buy coins in ``month``, and whether it did.

    The month before is what is learned from: which accounts paid in it, given
    what they had done until then.  The same evidence then scores what the
    accounts have done until ``month``.
    """
    accounts, recharges, sends, logs = (
        read_table(spark, data_dir, name) for name in ("accounts", "recharges", "gift_sends", "watch_logs"))
    start = _month_start(month)
    earlier = _paid_in(current_orders_of(recharges.filter(F.col("status_at") < start)), _month_start(month, 1), start)
    prior, added = evidence(account_features(accounts, recharges, sends, logs, month, back=1),
                            earlier.select("user_id").distinct())
    total = F.lit(prior)
    for feature, classes in added.items():
        if classes:
            table = F.create_map(*[F.lit(v) for item in sorted(classes.items()) for v in item])
            total = total + F.coalesce(F.try_element_at(table, F.col(feature)), F.lit(0.0))
    paid = _paid_in(current_orders_of(recharges), start, _month_start(month, -1)).select("user_id").distinct()
    return (account_features(accounts, recharges, sends, logs, month)
            .select("user_id", (1 / (1 + F.exp(-total))).alias("score"))
            .join(paid.withColumn("_paid", F.lit(True)), "user_id", "left")
            .select("user_id", "score", F.coalesce("_paid", F.lit(False)).alias("paid")))


def _open_by_hour(logs: DataFrame, first_hour: datetime.datetime, weeks_back: int, weeks: int) -> DataFrame:
    """Viewings open at each whole hour (numbered from ``first_hour``) of some weeks; hours without any may be missing."""
    start = F.lit(first_hour - datetime.timedelta(weeks=weeks_back)).cast("timestamp_ntz")
    end = F.lit(first_hour + datetime.timedelta(weeks=weeks - weeks_back)).cast("timestamp_ntz")
    views = watch_views_of(logs).filter(F.col("watch_seconds").isNotNull() & (F.col("enter_at") < end)
                                        & (F.col("leave_at") > start))
    hour = micros_between(F.lit(first_hour).cast("timestamp_ntz"), "hour_start") / MICROS_PER_HOUR
    return (open_at_each_hour(views, "enter_at", "leave_at", {})
            .filter((F.col("hour_start") >= start) & (F.col("hour_start") < end))
            .select(hour.cast("int").alias("hour"), "n_open"))


def viewer_load_forecast(spark: SparkSession, data_dir: str, first_hour: datetime.datetime = NEXT_WEEK) -> DataFrame:
    """Viewings to expect at each hour of the week from ``first_hour`` on, and how many there were.

    The forecast is the average of the same hour in the weeks before, each
    raised by the growth from week to week since.  Only rows received before
    ``first_hour`` bear on it.
    """
    logs = read_table(spark, data_dir, "watch_logs")
    start = F.lit(first_hour).cast("timestamp_ntz")
    past = _open_by_hour(logs.filter(F.col("logged_at") < start), first_hour, PAST_WEEKS, PAST_WEEKS)
    weeks: list[dict[int, int]] = [{} for _ in range(PAST_WEEKS)]  # the last one first
    for r in past.collect():  # one row for each hour of the past weeks
        weeks[(-r.hour - 1) // WEEK_HOURS][r.hour % WEEK_HOURS] = r.n_open
    totals = [sum(week.values()) for week in weeks]
    half = PAST_WEEKS // 2
    growth = 1.0
    if all(totals):
        growth = min(2.0, max(0.5, (sum(totals[:half]) / sum(totals[half:])) ** (1 / half)))
    known = [(week, growth ** (back + 1)) for back, week in enumerate(weeks) if totals[back]]
    expected = [sum(week.get(hour, 0) * raised for week, raised in known) / max(1, len(known)) for hour in range(WEEK_HOURS)]
    hours = spark.range(WEEK_HOURS).select(F.col("id").cast("int").alias("hour"))
    return hours.join(F.broadcast(_open_by_hour(logs, first_hour, 0, 1)), "hour", "left").select(
        F.timestamp_add("HOUR", F.col("hour"), start).alias("hour_start"),
        F.array(*[F.lit(e) for e in expected])[F.col("hour")].alias("forecast"),
        F.coalesce("n_open", F.lit(0).cast("bigint")).alias("n_open"))
