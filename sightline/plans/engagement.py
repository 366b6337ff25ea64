"""Cross-table reports: the streamer scorecard, acquisition channel value,
activity by account type, gift conversion of viewers and time to first gift.

Each source is aggregated to the report's grain (or to one row per user)
before the tables are joined, so joins move per-key summaries rather than
raw events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.columns import day_of, fold_or_unknown, hours_between, month_of
from sightline.plans.gifts import TXN_CTE, transactions_of
from sightline.plans.live import sessions_of
from sightline.plans.recharge import ORDERS_CTE, current_orders_of
from sightline.plans.watch import WATCH_VIEWS_CTE, fold_sql, watch_views_of
from sightline.sources.tables import read_table

def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def _months(first_month: str, last_month: str) -> list[str]:
    y, m = map(int, first_month.split("-"))
    ly, lm = map(int, last_month.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def streamer_scorecard_monthly(spark: SparkSession, data_dir: str, first_month: str = "2026-03",
                               last_month: str = "2026-05") -> DataFrame:
    """One row per streamer and month of the range: hours on air, distinct
    viewers, gift coins and net follows, zeros where nothing happened."""
    streamers = read_table(spark, data_dir, "streamers")
    months = F.array(*[F.lit(m) for m in _months(first_month, last_month)])
    base = streamers.select("streamer_id", F.explode(months).alias("month"), "category", "agency_id")
    keys = ["streamer_id", "month"]
    shows = sessions_of(read_table(spark, data_dir, "live_sessions"))
    hours = (shows.groupBy("streamer_id", month_of("started_at").alias("month"))
             .agg(F.sum(F.when(F.col("ended_at") >= F.col("started_at"),
                               hours_between("started_at", "ended_at"))).alias("_hours")))
    viewers = (read_table(spark, data_dir, "watch_logs").filter(F.col("user_id").isNotNull())
               .groupBy("streamer_id", month_of("event_at").alias("month"))
               .agg(F.count_distinct("user_id").alias("_viewers")))
    coins = (transactions_of(read_table(spark, data_dir, "gift_sends"))
             .groupBy("streamer_id", month_of("sent_at").alias("month")).agg(F.sum("coins").alias("_coins")))
    follows = (read_table(spark, data_dir, "follows").distinct()
               .groupBy("streamer_id", month_of("acted_at").alias("month"))
               .agg((F.count(F.when(F.col("action") == "follow", 1))
                     - F.count(F.when(F.col("action") == "unfollow", 1))).alias("_net")))
    joined = reduce(lambda left, right: left.join(right, keys, "left"), [base, hours, viewers, coins, follows])
    return joined.select(
        "streamer_id", "month", "category", "agency_id",
        F.coalesce("_hours", F.lit(0.0)).alias("live_hours"),
        F.coalesce("_viewers", _zero()).alias("n_viewers"),
        F.coalesce("_coins", _zero()).alias("coins"),
        F.coalesce("_net", _zero()).alias("net_follows"))


STREAMER_SCORECARD_MONTHLY_SQL = "WITH " + TXN_CTE + """,
m AS (SELECT unnest(['2026-03', '2026-04', '2026-05']) AS month),
b AS (SELECT s.streamer_id, m.month, s.category, s.agency_id FROM streamers s CROSS JOIN m),
l AS (SELECT streamer_id, strftime(started_at, '%Y-%m') AS month,
             SUM(CASE WHEN ended_at >= started_at
                      THEN date_diff('microsecond', started_at, ended_at) / 3600000000.0 END) AS h
      FROM (SELECT DISTINCT * FROM live_sessions) GROUP BY 1, 2),
v AS (SELECT streamer_id, strftime(event_at, '%Y-%m') AS month, COUNT(DISTINCT user_id) AS n
      FROM watch_logs GROUP BY 1, 2),
c AS (SELECT streamer_id, strftime(sent_at, '%Y-%m') AS month, SUM(coins) AS c FROM g GROUP BY 1, 2),
f AS (SELECT streamer_id, strftime(acted_at, '%Y-%m') AS month,
             COUNT(*) FILTER (WHERE action = 'follow') - COUNT(*) FILTER (WHERE action = 'unfollow') AS n
      FROM (SELECT DISTINCT * FROM follows) GROUP BY 1, 2)
SELECT b.streamer_id, b.month, b.category, b.agency_id, COALESCE(l.h, 0.0) AS live_hours,
       COALESCE(v.n, 0) AS n_viewers, CAST(COALESCE(c.c, 0) AS BIGINT) AS coins, COALESCE(f.n, 0) AS net_follows
FROM b LEFT JOIN l ON l.streamer_id = b.streamer_id AND l.month = b.month
LEFT JOIN v ON v.streamer_id = b.streamer_id AND v.month = b.month
LEFT JOIN c ON c.streamer_id = b.streamer_id AND c.month = b.month
LEFT JOIN f ON f.streamer_id = b.streamer_id AND f.month = b.month
"""


def channel_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acquisition channel: accounts, and how many of them watched, paid and gifted."""
    accounts = read_table(spark, data_dir, "accounts").select(
        "user_id", fold_or_unknown("reg_channel").alias("reg_channel"))
    watchers = (read_table(spark, data_dir, "watch_logs").select("user_id")
                .filter(F.col("user_id").isNotNull()).distinct().withColumn("_watched", F.lit(True)))
    payers = (current_orders_of(read_table(spark, data_dir, "recharges"))
              .filter(F.col("paid_at").isNotNull())
              .groupBy("user_id").agg(F.sum("amount").alias("_paid")))
    gifters = (read_table(spark, data_dir, "gift_sends").select(F.col("sender_id").alias("user_id"))
               .distinct().withColumn("_gifted", F.lit(True)))
    joined = (accounts.join(watchers, "user_id", "left").join(payers, "user_id", "left")
              .join(gifters, "user_id", "left"))
    out = joined.groupBy("reg_channel").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count("_watched").alias("n_watchers"),
        F.count("_paid").alias("n_payers"),
        F.count("_gifted").alias("n_gifters"),
        F.coalesce(F.sum("_paid"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("paid_amount"))
    return out.withColumn("payer_rate", F.col("n_payers") / F.col("n_accounts"))


CHANNEL_VALUE_REPORT_SQL = "WITH " + ORDERS_CTE + f""",
a AS (SELECT user_id, {fold_sql('reg_channel')} AS reg_channel FROM accounts),
w AS (SELECT DISTINCT user_id FROM watch_logs WHERE user_id IS NOT NULL),
p AS (SELECT user_id, SUM(amount) AS amt FROM orders_now WHERE paid_at IS NOT NULL GROUP BY 1),
s AS (SELECT DISTINCT sender_id AS user_id FROM gift_sends)
SELECT a.reg_channel, COUNT(*) AS n_accounts, COUNT(w.user_id) AS n_watchers, COUNT(p.user_id) AS n_payers,
       COUNT(s.user_id) AS n_gifters, CAST(COALESCE(SUM(p.amt), 0) AS DECIMAL(18,2)) AS paid_amount,
       COUNT(p.user_id) / COUNT(*) AS payer_rate
FROM a LEFT JOIN w ON w.user_id = a.user_id LEFT JOIN p ON p.user_id = a.user_id
LEFT JOIN s ON s.user_id = a.user_id GROUP BY 1
"""


def activity_by_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch events, gift transactions and coins, and recharge rows per account
    type, with guests and users missing from accounts as their own types.

    Each activity table is first counted per user (map-side combined); the
    per-user counts of all tables are summed into one row per user and meet
    the accounts in a single full outer join, so accounts are read once and
    every join input holds one row per user.
    """
    metrics = ["n_watch_events", "n_gift_txn", "n_recharge_rows", "gift_coins"]

    def per_user(df: DataFrame, user: str, **aggs: F.Column) -> DataFrame:
        counted = df.groupBy(F.col(user).alias("user_id")).agg(*[c.alias(m) for m, c in aggs.items()])
        return counted.select("user_id", *[(F.col(m) if m in aggs else _zero()).alias(m) for m in metrics])

    events = read_table(spark, data_dir, "watch_logs").select("watch_id", "action", "user_id").distinct()
    watch = per_user(events, "user_id", n_watch_events=F.count(F.lit(1)))
    gifts = per_user(transactions_of(read_table(spark, data_dir, "gift_sends")), "sender_id",
                     n_gift_txn=F.count(F.lit(1)), gift_coins=F.sum("coins"))
    recharges = per_user(read_table(spark, data_dir, "recharges").distinct(), "user_id",
                         n_recharge_rows=F.count(F.lit(1)))
    activity = (reduce(DataFrame.unionByName, [watch, gifts, recharges])
                .groupBy("user_id").agg(*[F.sum(m).alias(m) for m in metrics]))
    accounts = read_table(spark, data_dir, "accounts").select(
        F.col("user_id").alias("_uid"), "account_type", F.lit(1).alias("_account"))
    joined = activity.join(accounts, activity["user_id"] == accounts["_uid"], "full_outer")
    kind = (F.when(F.col("_uid").isNotNull(), F.col("account_type"))
            .when(F.col("user_id").isNull(), "guest").otherwise("unknown"))
    return joined.groupBy(kind.alias("account_type")).agg(
        F.count("_account").alias("n_accounts"),
        *[F.coalesce(F.sum(m), _zero()).cast("bigint").alias(m) for m in metrics])


ACTIVITY_BY_ACCOUNT_TYPE_SQL = "WITH " + TXN_CTE + """,
t AS (SELECT user_id, account_type FROM accounts),
w AS (SELECT CASE WHEN x.user_id IS NULL THEN 'guest' WHEN t.user_id IS NULL THEN 'unknown'
                  ELSE t.account_type END AS ty, COUNT(*) AS n
      FROM (SELECT DISTINCT * FROM watch_logs) x LEFT JOIN t ON t.user_id = x.user_id GROUP BY 1),
gg AS (SELECT CASE WHEN g.sender_id IS NULL THEN 'guest' WHEN t.user_id IS NULL THEN 'unknown'
                   ELSE t.account_type END AS ty, COUNT(*) AS n, SUM(g.coins) AS c
       FROM g LEFT JOIN t ON t.user_id = g.sender_id GROUP BY 1),
r AS (SELECT CASE WHEN x.user_id IS NULL THEN 'guest' WHEN t.user_id IS NULL THEN 'unknown'
                  ELSE t.account_type END AS ty, COUNT(*) AS n
      FROM (SELECT DISTINCT * FROM recharges) x LEFT JOIN t ON t.user_id = x.user_id GROUP BY 1),
a AS (SELECT account_type AS ty, COUNT(*) AS n FROM accounts GROUP BY 1),
ty AS (SELECT ty FROM a UNION SELECT ty FROM w UNION SELECT ty FROM gg UNION SELECT ty FROM r)
SELECT ty.ty AS account_type, COALESCE(a.n, 0) AS n_accounts, COALESCE(w.n, 0) AS n_watch_events,
       COALESCE(gg.n, 0) AS n_gift_txn, COALESCE(r.n, 0) AS n_recharge_rows,
       CAST(COALESCE(gg.c, 0) AS BIGINT) AS gift_coins
FROM ty LEFT JOIN a ON a.ty = ty.ty LEFT JOIN w ON w.ty = ty.ty LEFT JOIN gg ON gg.ty = ty.ty
LEFT JOIN r ON r.ty = ty.ty
"""


AUTOMATED_ACCOUNT_TYPES = ("robot", "test")


def robot_activity_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: viewings entered, gift coins sent and paid recharge money, with
    the part of each coming from robot and test accounts and its share.

    Guests and users missing from accounts count as real activity.  Each
    source is reduced to one row per (day, user) or (day, viewing) before
    it meets the automated-account ids, and the three daily summaries are
    unioned and summed per day, so no source is joined to another.
    """
    bots = (read_table(spark, data_dir, "accounts")
            .filter(F.col("account_type").isin(*AUTOMATED_ACCOUNT_TYPES))
            .select("user_id", F.lit(True).alias("_bot")))
    is_bot = F.coalesce(F.col("_bot"), F.lit(False))
    zero, zero_money = _zero(), F.lit(0).cast("decimal(18,2)")

    enters = (read_table(spark, data_dir, "watch_logs").filter(F.col("action") == "enter")
              .select(day_of("event_at").alias("day"), "user_id", "watch_id"))
    # Guests skip the join, where they would all meet in one partition.
    known = enters.filter(F.col("user_id").isNotNull()).join(bots, "user_id", "left")
    guests = enters.filter(F.col("user_id").isNull()).withColumn("_bot", F.lit(False))
    per_view = (known.unionByName(guests)
                .groupBy("day", "watch_id").agg(F.max(is_bot).alias("_b")))
    views = per_view.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_views"), F.count(F.when(F.col("_b"), 1)).alias("n_bot_views"))

    txns = transactions_of(read_table(spark, data_dir, "gift_sends"))
    sender_day = (txns.groupBy(day_of("sent_at").alias("day"), F.col("sender_id").alias("user_id"))
                  .agg(F.sum("coins").alias("_c")))
    gifts = (sender_day.join(bots, "user_id", "left").groupBy("day").agg(
        F.sum("_c").alias("gift_coins"), F.sum(F.when(is_bot, F.col("_c")).otherwise(0)).alias("bot_gift_coins")))

    paid = current_orders_of(read_table(spark, data_dir, "recharges")).filter(F.col("paid_at").isNotNull())
    payer_day = paid.groupBy(day_of("paid_at").alias("day"), "user_id").agg(F.sum("amount").alias("_a"))
    money = (payer_day.join(bots, "user_id", "left").groupBy("day").agg(
        F.sum("_a").alias("paid_amount"),
        F.sum(F.when(is_bot, F.col("_a")).otherwise(zero_money)).alias("bot_paid_amount")))

    counts = ["n_views", "n_bot_views", "gift_coins", "bot_gift_coins"]
    amounts = ["paid_amount", "bot_paid_amount"]

    def padded(df: DataFrame) -> DataFrame:
        return df.select("day", *[(F.col(c) if c in df.columns else zero).cast("bigint").alias(c) for c in counts],
                         *[(F.col(c) if c in df.columns else zero_money).cast("decimal(18,2)").alias(c)
                           for c in amounts])

    daily = reduce(DataFrame.unionByName, [padded(views), padded(gifts), padded(money)]).groupBy("day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts],
        *[F.sum(c).cast("decimal(18,2)").alias(c) for c in amounts])

    def share(part: str, whole: str) -> F.Column:
        return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))

    return daily.select("day", "n_views", "n_bot_views", share("n_bot_views", "n_views").alias("view_share"),
                        "gift_coins", "bot_gift_coins", share("bot_gift_coins", "gift_coins").alias("gift_share"),
                        "paid_amount", "bot_paid_amount",
                        share("bot_paid_amount", "paid_amount").alias("paid_share"))


ROBOT_ACTIVITY_SHARE_DAILY_SQL = "WITH " + TXN_CTE + ", " + ORDERS_CTE + """,
b AS (SELECT user_id FROM accounts WHERE account_type IN ('robot', 'test')),
v AS (SELECT CAST(w.event_at AS DATE) AS day, COUNT(DISTINCT w.watch_id) AS n_views,
             COUNT(DISTINCT CASE WHEN b.user_id IS NOT NULL THEN w.watch_id END) AS n_bot_views
      FROM watch_logs w LEFT JOIN b ON b.user_id = w.user_id WHERE w.action = 'enter' GROUP BY 1),
gd AS (SELECT CAST(g.sent_at AS DATE) AS day, SUM(g.coins) AS gift_coins,
              SUM(CASE WHEN b.user_id IS NOT NULL THEN g.coins ELSE 0 END) AS bot_gift_coins
       FROM g LEFT JOIN b ON b.user_id = g.sender_id GROUP BY 1),
pd AS (SELECT CAST(o.paid_at AS DATE) AS day, SUM(o.amount) AS paid_amount,
              SUM(CASE WHEN b.user_id IS NOT NULL THEN o.amount ELSE 0 END) AS bot_paid_amount
       FROM orders_now o LEFT JOIN b ON b.user_id = o.user_id WHERE o.paid_at IS NOT NULL GROUP BY 1),
d AS (SELECT day FROM v UNION SELECT day FROM gd UNION SELECT day FROM pd),
x AS (SELECT d.day, COALESCE(v.n_views, 0) AS n_views, COALESCE(v.n_bot_views, 0) AS n_bot_views,
             CAST(COALESCE(gd.gift_coins, 0) AS BIGINT) AS gift_coins,
             CAST(COALESCE(gd.bot_gift_coins, 0) AS BIGINT) AS bot_gift_coins,
             CAST(COALESCE(pd.paid_amount, 0) AS DECIMAL(18,2)) AS paid_amount,
             CAST(COALESCE(pd.bot_paid_amount, 0) AS DECIMAL(18,2)) AS bot_paid_amount
      FROM d LEFT JOIN v ON v.day = d.day LEFT JOIN gd ON gd.day = d.day LEFT JOIN pd ON pd.day = d.day)
SELECT day, n_views, n_bot_views, n_bot_views / NULLIF(n_views, 0) AS view_share,
       gift_coins, bot_gift_coins, bot_gift_coins / NULLIF(gift_coins, 0) AS gift_share,
       paid_amount, bot_paid_amount,
       CAST(bot_paid_amount AS DOUBLE) / NULLIF(CAST(paid_amount AS DOUBLE), 0) AS paid_share
FROM x
"""


def monthly_engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: logged-in viewers, gift senders and payers, and how they
    overlap (viewers who gifted, viewers who paid, users doing all three).

    Each source becomes distinct (user, month) rows carrying one flag; the
    flags are combined per (user, month) by one map-side combined
    aggregation and counted per month, so no source is joined to another.
    Payers are users with a paid coin purchase, by month of payment.
    """
    def flagged(df: DataFrame, user: str, ts: str, flag: str) -> DataFrame:
        return df.filter(F.col(user).isNotNull()).select(
            F.col(user).alias("user_id"), month_of(ts).alias("month"),
            *[F.lit(f == flag).alias(f) for f in ("_v", "_g", "_p")])

    viewers = flagged(read_table(spark, data_dir, "watch_logs"), "user_id", "event_at", "_v")
    gifters = flagged(read_table(spark, data_dir, "gift_sends"), "sender_id", "sent_at", "_g")
    payers = flagged(current_orders_of(read_table(spark, data_dir, "recharges"))
                     .filter(F.col("paid_at").isNotNull()), "user_id", "paid_at", "_p")
    per_user = (reduce(DataFrame.unionByName, [viewers, gifters, payers])
                .groupBy("user_id", "month")
                .agg(*[F.bool_or(f).alias(f) for f in ("_v", "_g", "_p")]))
    v, g, p = F.col("_v"), F.col("_g"), F.col("_p")
    return per_user.groupBy("month").agg(
        F.count(F.when(v, 1)).alias("n_viewers"),
        F.count(F.when(g, 1)).alias("n_gifters"),
        F.count(F.when(p, 1)).alias("n_payers"),
        F.count(F.when(v & g, 1)).alias("n_viewers_gifted"),
        F.count(F.when(v & p, 1)).alias("n_viewers_paid"),
        F.count(F.when(v & g & p, 1)).alias("n_all_three"))


MONTHLY_ENGAGEMENT_FUNNEL_SQL = "WITH " + ORDERS_CTE + """,
v AS (SELECT DISTINCT user_id, strftime(event_at, '%Y-%m') AS month FROM watch_logs WHERE user_id IS NOT NULL),
g AS (SELECT DISTINCT sender_id AS user_id, strftime(sent_at, '%Y-%m') AS month FROM gift_sends),
p AS (SELECT DISTINCT user_id, strftime(paid_at, '%Y-%m') AS month FROM orders_now
      WHERE paid_at IS NOT NULL AND user_id IS NOT NULL),
u AS (SELECT user_id, month FROM v UNION SELECT user_id, month FROM g UNION SELECT user_id, month FROM p),
x AS (SELECT u.month, v.user_id IS NOT NULL AS iv, g.user_id IS NOT NULL AS ig, p.user_id IS NOT NULL AS ip
      FROM u LEFT JOIN v ON v.user_id = u.user_id AND v.month = u.month
      LEFT JOIN g ON g.user_id = u.user_id AND g.month = u.month
      LEFT JOIN p ON p.user_id = u.user_id AND p.month = u.month)
SELECT month, COUNT(*) FILTER (WHERE iv) AS n_viewers, COUNT(*) FILTER (WHERE ig) AS n_gifters,
       COUNT(*) FILTER (WHERE ip) AS n_payers, COUNT(*) FILTER (WHERE iv AND ig) AS n_viewers_gifted,
       COUNT(*) FILTER (WHERE iv AND ip) AS n_viewers_paid, COUNT(*) FILTER (WHERE iv AND ig AND ip) AS n_all_three
FROM x GROUP BY 1
"""


def watch_to_gift_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per show with logged-in viewers: viewers who gifted during it, and gifters never seen watching.

    Viewers and gifters are reduced to distinct (session, user) pairs and
    full-outer joined on that pair, so no show's audience is held in one piece.
    """
    viewers = (read_table(spark, data_dir, "watch_logs")
               .filter(F.col("session_id").isNotNull() & F.col("user_id").isNotNull())
               .select("session_id", "user_id").distinct().withColumn("_viewer", F.lit(True)))
    gifters = (read_table(spark, data_dir, "gift_sends").filter(F.col("session_id").isNotNull())
               .select("session_id", F.col("sender_id").alias("user_id")).distinct()
               .withColumn("_gifter", F.lit(True)))
    both = viewers.join(gifters, ["session_id", "user_id"], "full")
    out = both.groupBy("session_id").agg(
        F.count("_viewer").alias("n_viewers"),
        F.count(F.when(F.col("_viewer") & F.col("_gifter"), 1)).alias("n_gifting_viewers"),
        F.count(F.when(F.col("_viewer").isNull(), 1)).alias("n_gifters_not_seen"))
    return (out.filter(F.col("n_viewers") > 0)
            .select("session_id", "n_viewers", "n_gifting_viewers",
                    (F.col("n_gifting_viewers") / F.col("n_viewers")).alias("conversion"),
                    "n_gifters_not_seen"))


WATCH_TO_GIFT_CONVERSION_SQL = """
WITH v AS (SELECT DISTINCT session_id, user_id FROM watch_logs
           WHERE session_id IS NOT NULL AND user_id IS NOT NULL),
g AS (SELECT DISTINCT session_id, sender_id AS user_id FROM gift_sends WHERE session_id IS NOT NULL),
a AS (SELECT v.session_id, COUNT(*) AS n_viewers, COUNT(g.user_id) AS n_gifting_viewers
      FROM v LEFT JOIN g ON g.session_id = v.session_id AND g.user_id = v.user_id GROUP BY 1),
b AS (SELECT g.session_id, COUNT(*) AS n FROM g
      WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.session_id = g.session_id AND v.user_id = g.user_id)
      GROUP BY 1)
SELECT a.session_id, a.n_viewers, a.n_gifting_viewers, a.n_gifting_viewers / a.n_viewers AS conversion,
       COALESCE(b.n, 0) AS n_gifters_not_seen
FROM a LEFT JOIN b ON b.session_id = a.session_id
"""


def time_to_first_gift(spark: SparkSession, data_dir: str, span_start: str = "2026-03-01",
                       span_end: str = "2026-06-01") -> DataFrame:
    """For accounts registered in the span that sent gifts: first gift time,
    hours from registration, and coins sent at that first instant."""
    per_instant = (transactions_of(read_table(spark, data_dir, "gift_sends"))
                   .groupBy(F.col("sender_id").alias("user_id"), "sent_at")
                   .agg(F.sum("coins").alias("_coins")))
    first = per_instant.groupBy("user_id").agg(F.min(F.struct("sent_at", "_coins")).alias("_f"))
    accounts = (read_table(spark, data_dir, "accounts")
                .filter((F.col("registered_at") >= F.lit(span_start).cast("timestamp_ntz"))
                        & (F.col("registered_at") < F.lit(span_end).cast("timestamp_ntz")))
                .select("user_id", "registered_at"))
    return accounts.join(first, "user_id").select(
        "user_id", "registered_at", F.col("_f.sent_at").alias("first_gift_at"),
        hours_between("registered_at", "_f.sent_at").alias("hours_to_first_gift"),
        F.col("_f._coins").alias("first_gift_coins"))


TIME_TO_FIRST_GIFT_SQL = "WITH " + TXN_CTE + """,
f AS (SELECT sender_id, MIN(sent_at) AS fa FROM g GROUP BY 1)
SELECT a.user_id, a.registered_at, f.fa AS first_gift_at,
       date_diff('microsecond', a.registered_at, f.fa) / 3600000000.0 AS hours_to_first_gift,
       (SELECT CAST(SUM(coins) AS BIGINT) FROM g WHERE g.sender_id = f.sender_id AND g.sent_at = f.fa)
         AS first_gift_coins
FROM accounts a JOIN f ON f.sender_id = a.user_id
WHERE a.registered_at >= TIMESTAMP '2026-03-01' AND a.registered_at < TIMESTAMP '2026-06-01'
"""


def purchase_credit_monthly(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Money paid per month, credited to the streamers whom the buyers had been watching.

    An order's amount is split equally among the viewings that its buyer began
    in the ``days`` days before the payment; without any it goes to no streamer.
    """
    orders = (current_orders_of(read_table(spark, data_dir, "recharges")).filter("paid_at is not null")
              .select("order_no", "user_id", "amount", "paid_at"))
    views = (watch_views_of(read_table(spark, data_dir, "watch_logs")).filter("user_id is not null and enter_at is not null")
             .select("user_id", "streamer_id", "enter_at", day_of("enter_at").alias("day")))
    # Met by user and day, so a user with very many viewings is spread over tasks.
    seen = (orders.withColumn("day", F.explode(F.sequence(F.date_sub(day_of("paid_at"), days), day_of("paid_at"))))
            .join(views, ["user_id", "day"])
            .filter((F.col("enter_at") <= F.col("paid_at"))
                    & (F.col("enter_at") >= F.col("paid_at") - F.make_dt_interval(F.lit(days))))
            .groupBy("order_no", "streamer_id").agg(F.count(F.lit(1)).alias("n")))
    shares = seen.select("order_no", "streamer_id",
                         (F.col("n") / F.sum("n").over(Window.partitionBy("order_no"))).alias("share"))
    return (orders.join(shares, "order_no", "left").groupBy(month_of("paid_at").alias("month"), "streamer_id")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count_distinct("user_id").alias("n_buyers"),
                 F.sum(F.col("amount").cast("double") * F.coalesce("share", F.lit(1.0))).alias("amount")))


PURCHASE_CREDIT_MONTHLY_SQL = "WITH " + ORDERS_CTE + ", " + WATCH_VIEWS_CTE + """,
o AS (SELECT order_no, user_id, amount, paid_at FROM orders_now WHERE paid_at IS NOT NULL),
p AS (SELECT o.*, v.streamer_id, COUNT(*) OVER (PARTITION BY o.order_no) AS n
      FROM o LEFT JOIN views v ON v.user_id = o.user_id AND v.enter_at <= o.paid_at
                              AND v.enter_at >= o.paid_at - INTERVAL 7 DAY)
SELECT strftime(paid_at, '%Y-%m') AS month, streamer_id, COUNT(DISTINCT order_no) AS n_orders,
       COUNT(DISTINCT user_id) AS n_buyers, SUM(CAST(amount AS DOUBLE) / n) AS amount
FROM p GROUP BY 1, 2
"""
