"""The daily report of the platform's key figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.columns import day_of
from sightline.plans.gifts import DAILY_GIFT_REVENUE_SQL, daily_gift_revenue
from sightline.plans.recharge import ORDERS_CTE, current_orders_of
from sightline.plans.watch import DAILY_ACTIVE_VIEWERS_SQL, daily_active_viewers
from sightline.sources.tables import read_table

# Days before a day whose mean is taken as usual.
USUAL_DAYS = 7


def _long(values: DataFrame, *metrics: str) -> DataFrame:
    """A row for each day and metric, from one row per day."""
    return values.select("day", *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        "day", list(metrics), "metric", "value")


def daily_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of every key figure on every day, next to its mean of the seven days before.

    Days run from the first to the last watch event; a day without data counts
    as 0, so that an outage shows.
    """
    def table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    viewers = daily_active_viewers(spark, data_dir).withColumnsRenamed({"n_users": "active_users", "n_views": "viewings"})
    accounts = table("accounts").groupBy(day_of("registered_at").alias("day")).agg(
        F.count(F.lit(1)).alias("new_accounts"))
    shows = table("live_sessions").groupBy(day_of("started_at").alias("day")).agg(
        F.count_distinct("session_id").alias("shows"))
    coins = daily_gift_revenue(spark, data_dir).withColumnRenamed("coins", "gift_coins")
    payments = current_orders_of(table("recharges")).filter("paid_at IS NOT NULL").groupBy(
        day_of("paid_at").alias("day")).agg(F.count_distinct("user_id").alias("payers"), F.sum("amount").alias("paid_amount"))
    values = (_long(viewers, "active_users", "viewings").unionByName(_long(accounts, "new_accounts"))
              .unionByName(_long(shows, "shows")).unionByName(_long(coins, "gift_coins"))
              .unionByName(_long(payments, "payers", "paid_amount")))
    metrics = ["active_users", "viewings", "new_accounts", "shows", "gift_coins", "payers", "paid_amount"]
    grid = (table("watch_logs").agg(F.min("event_at").alias("_first"), F.max("event_at").alias("_last"))
            .filter("_first IS NOT NULL")
            .select(F.explode(F.sequence(day_of("_first"), day_of("_last"))).alias("day"))
            .select("day", F.explode(F.array(*map(F.lit, metrics))).alias("metric")))
    by_day = Window.partitionBy("metric").orderBy("day")  # one row per day
    before = by_day.rowsBetween(-USUAL_DAYS, -1)
    return (grid.join(values, ["day", "metric"], "left").withColumn("value", F.coalesce("value", F.lit(0.0)))
            .withColumn("usual", F.when(F.count("value").over(before) == USUAL_DAYS, F.avg("value").over(before)))
            .select("day", "metric", "value", "usual",
                    (F.try_divide("value", "usual") - 1).alias("change")))


DAILY_KPI_REPORT_SQL = "WITH " + ORDERS_CTE + f""",
v AS ({DAILY_ACTIVE_VIEWERS_SQL}), c AS ({DAILY_GIFT_REVENUE_SQL}),""" + """
m AS (SELECT day, 'active_users' AS metric, CAST(n_users AS DOUBLE) AS value FROM v
      UNION ALL SELECT day, 'viewings', n_views FROM v
      UNION ALL SELECT CAST(registered_at AS DATE), 'new_accounts', COUNT(*) FROM accounts GROUP BY 1
      UNION ALL SELECT CAST(started_at AS DATE), 'shows', COUNT(DISTINCT session_id) FROM live_sessions GROUP BY 1
      UNION ALL SELECT day, 'gift_coins', coins FROM c
      UNION ALL SELECT CAST(paid_at AS DATE), 'payers', COUNT(DISTINCT user_id) FROM orders_now
                WHERE paid_at IS NOT NULL GROUP BY 1
      UNION ALL SELECT CAST(paid_at AS DATE), 'paid_amount', SUM(amount) FROM orders_now
                WHERE paid_at IS NOT NULL GROUP BY 1),
d AS (SELECT CAST(UNNEST(generate_series(CAST(MIN(event_at) AS DATE), CAST(MAX(event_at) AS DATE), INTERVAL 1 DAY)) AS DATE)
             AS day FROM watch_logs),
g AS (SELECT d.day, k.metric, COALESCE(m.value, 0) AS value
      FROM d CROSS JOIN (SELECT DISTINCT metric FROM m) k LEFT JOIN m ON m.day = d.day AND m.metric = k.metric),
u AS (SELECT a.day, a.metric, a.value, CASE WHEN COUNT(b.day) = 7 THEN AVG(b.value) END AS usual
      FROM g a LEFT JOIN g b ON b.metric = a.metric AND b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY 1, 2, 3)
SELECT day, metric, value, usual, value / NULLIF(usual, 0) - 1 AS change FROM u
"""
