"""Jobs over the coin-purchase status log.

An order has one row per status it reached (created, then paid, failed or
closed, then refunded after paid).  ``order_state_of`` folds rows into one
state row per order using only ``min`` and ``max`` of ordered structs, so
folding is associative, commutative and idempotent: the same fold merges raw
rows, merges a new batch into an existing order table, and leaves the table
unchanged when a batch is applied twice.  All order reports start from the
current orders (one row per order_no).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.columns import (
    MICROS_PER_DAY, day_of, fold, micros_between, month_index, month_label, month_of)
from sightline.sources.tables import read_table

STATUSES = ("created", "paid", "failed", "closed", "refunded")

ORDER_COLUMNS = ["order_no", "user_id", "amount", "coins", "pay_channel", "platform",
                 "created_at", "paid_at", "refunded_at", "status"]


def lifecycle_rank(status: Column) -> Column:
    """Order of statuses at equal times: created < paid, failed, closed < refunded."""
    return (F.when(status == "created", 0).when(status == "refunded", 2).otherwise(1))


def _state_columns(first: Column, last: Column, at: dict[str, Column]) -> list[Column]:
    return [first.alias("_first"), last.alias("_last"),
            *[at[s].alias(f"{s}_at") for s in STATUSES]]


def order_state_of(rows: DataFrame) -> DataFrame:
    """Fold raw status rows into one mergeable state row per order_no."""
    status = F.col("status")
    key = [F.col("status_at").alias("at"), lifecycle_rank(status).alias("rank"), status.alias("status")]
    first = F.struct(*key, "user_id", "amount", "coins", "platform", "pay_channel")
    last = F.struct(*key)
    rows = rows.select("order_no", first.alias("_first"), last.alias("_last"),
                       *[F.when(status == s, F.col("status_at")).alias(f"{s}_at") for s in STATUSES])
    return merge_order_states(rows)


def merge_order_states(states: DataFrame) -> DataFrame:
    """Merge state rows (from any number of batches) into one per order_no."""
    return states.groupBy("order_no").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        *[F.min(f"{s}_at").alias(f"{s}_at") for s in STATUSES])


def current_orders_from_state(state: DataFrame) -> DataFrame:
    """Current order rows from merged state rows."""
    return state.select(
        "order_no", F.col("_first.user_id").alias("user_id"), F.col("_first.amount").alias("amount"),
        F.col("_first.coins").alias("coins"), fold(F.col("_first.pay_channel")).alias("pay_channel"),
        F.col("_first.platform").alias("platform"), "created_at", "paid_at", "refunded_at",
        F.col("_last.status").alias("status"))


def current_orders_of(rows: DataFrame) -> DataFrame:
    return current_orders_from_state(order_state_of(rows))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_orders_of(read_table(spark, data_dir, "recharges"))


def _paid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _orders(spark, data_dir).filter(F.col("paid_at").isNotNull())


def current_recharge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per coin-purchase order."""
    return current_orders_of(read_table(spark, data_dir, "recharges", declared=True))


# Current orders as a SQL common table expression (``orders_now``) for the oracles.
ORDERS_CTE = """
orders_now AS (
  WITH k AS (SELECT *, CASE status WHEN 'created' THEN 0 WHEN 'refunded' THEN 2 ELSE 1 END AS rk
             FROM (SELECT DISTINCT * FROM recharges)),
  f AS (SELECT order_no, user_id, amount, coins, platform, pay_channel,
               ROW_NUMBER() OVER (PARTITION BY order_no ORDER BY status_at, rk, status) AS rn FROM k),
  l AS (SELECT order_no, status,
               ROW_NUMBER() OVER (PARTITION BY order_no ORDER BY status_at DESC, rk DESC, status DESC) AS rn
        FROM k),
  t AS (SELECT order_no, MIN(status_at) FILTER (WHERE status = 'created') AS created_at,
               MIN(status_at) FILTER (WHERE status = 'paid') AS paid_at,
               MIN(status_at) FILTER (WHERE status = 'refunded') AS refunded_at
        FROM k GROUP BY 1)
  SELECT f.order_no, f.user_id, f.amount, f.coins, lower(trim(f.pay_channel, ' ' || chr(9))) AS pay_channel,
         f.platform, t.created_at, t.paid_at, t.refunded_at, l.status
  FROM f JOIN t ON t.order_no = f.order_no JOIN l ON l.order_no = f.order_no
  WHERE f.rn = 1 AND l.rn = 1)
"""

CURRENT_RECHARGE_ORDERS_SQL = "WITH " + ORDERS_CTE + " SELECT * FROM orders_now"

def _zero_money() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def _money_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), _zero_money()).cast("decimal(18,2)")


def _refunded() -> Column:
    return F.col("refunded_at").isNotNull()


def daily_recharge_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid orders, payers, money, coins and refunds per paid day and channel."""
    return _paid(spark, data_dir).groupBy(day_of("paid_at").alias("day"), "pay_channel").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("user_id").alias("n_payers"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
        F.sum("coins").alias("coins"),
        F.count(F.when(_refunded(), 1)).alias("n_refunded"),
        _money_sum(F.when(_refunded(), F.col("amount"))).alias("refunded_amount"))


DAILY_RECHARGE_REVENUE_SQL = "WITH " + ORDERS_CTE + """
SELECT CAST(paid_at AS DATE) AS day, pay_channel, COUNT(*) AS n_orders, COUNT(DISTINCT user_id) AS n_payers,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS amount, CAST(SUM(coins) AS BIGINT) AS coins,
       COUNT(*) FILTER (WHERE refunded_at IS NOT NULL) AS n_refunded,
       CAST(COALESCE(SUM(amount) FILTER (WHERE refunded_at IS NOT NULL), 0) AS DECIMAL(18,2)) AS refunded_amount
FROM orders_now WHERE paid_at IS NOT NULL GROUP BY 1, 2
"""


def first_recharge_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """New payers per day, the money of their first orders, and those paying again that day.

    Two map-side combined aggregations (per user and day, then per user)
    find each user's first order and how many orders share its day.
    """
    paid = _paid(spark, data_dir)
    per_day = paid.groupBy("user_id", day_of("paid_at").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("paid_at", "order_no", "amount")).alias("_first"))
    per_user = per_day.groupBy("user_id").agg(F.min(F.struct("_day", "_first", "_n")).alias("_u"))
    return per_user.groupBy(F.col("_u._day").alias("day")).agg(
        F.count(F.lit(1)).alias("n_new_payers"),
        F.sum(F.col("_u._first.amount")).cast("decimal(18,2)").alias("first_amount"),
        F.count(F.when(F.col("_u._n") > 1, 1)).alias("n_repeat_same_day"))


FIRST_RECHARGE_DAILY_SQL = "WITH " + ORDERS_CTE + """,
p AS (SELECT * FROM orders_now WHERE paid_at IS NOT NULL),
f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY paid_at, order_no) AS rn FROM p),
x AS (SELECT f.user_id, CAST(f.paid_at AS DATE) AS day, f.amount,
             (SELECT COUNT(*) FROM p p2 WHERE p2.user_id = f.user_id
                AND CAST(p2.paid_at AS DATE) = CAST(f.paid_at AS DATE) AND p2.order_no <> f.order_no) AS others
      FROM f WHERE rn = 1)
SELECT day, COUNT(*) AS n_new_payers, CAST(SUM(amount) AS DECIMAL(18,2)) AS first_amount,
       COUNT(*) FILTER (WHERE others > 0) AS n_repeat_same_day
FROM x GROUP BY 1
"""


def payer_conversion_by_cohort(spark: SparkSession, data_dir: str, span_start: str = "2026-03-01",
                               span_end: str = "2026-06-01", window_days: int = 30) -> DataFrame:
    """Share of each registration month's accounts paying within ``window_days``."""
    cohort = (read_table(spark, data_dir, "accounts")
              .filter((F.col("registered_at") >= F.lit(span_start).cast("timestamp_ntz"))
                      & (F.col("registered_at") < F.lit(span_end).cast("timestamp_ntz")))
              .select("user_id", "registered_at", month_of("registered_at").alias("cohort_month")))
    paid = _paid(spark, data_dir).select("user_id", "paid_at", "amount")
    lag = micros_between("registered_at", "paid_at")
    early = (cohort.join(paid, "user_id")
             .filter((lag >= 0) & (lag < window_days * MICROS_PER_DAY))
             .groupBy("cohort_month")
             .agg(F.count_distinct("user_id").alias("_payers"), F.sum("amount").alias("_amount")))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("n_registered"))
    payers = F.coalesce(F.col("_payers"), F.lit(0).cast("bigint"))
    return sizes.join(early, "cohort_month", "left").select(
        "cohort_month", "n_registered", payers.alias("n_payers_30d"),
        (payers / F.col("n_registered")).alias("conversion"),
        F.coalesce(F.col("_amount"), _zero_money()).cast("decimal(18,2)").alias("amount_30d"))


PAYER_CONVERSION_BY_COHORT_SQL = "WITH " + ORDERS_CTE + """,
c AS (SELECT user_id, registered_at, strftime(registered_at, '%Y-%m') AS cm FROM accounts
      WHERE registered_at >= TIMESTAMP '2026-03-01' AND registered_at < TIMESTAMP '2026-06-01'),
p AS (SELECT c.user_id, c.cm, o.amount FROM c JOIN orders_now o ON o.user_id = c.user_id
      WHERE o.paid_at >= c.registered_at AND o.paid_at < c.registered_at + INTERVAL 30 DAY),
a AS (SELECT cm, COUNT(*) AS n_registered FROM c GROUP BY 1),
b AS (SELECT cm, COUNT(DISTINCT user_id) AS n_payers, SUM(amount) AS amt FROM p GROUP BY 1)
SELECT a.cm AS cohort_month, a.n_registered, COALESCE(b.n_payers, 0) AS n_payers_30d,
       COALESCE(b.n_payers, 0) / a.n_registered AS conversion,
       CAST(COALESCE(b.amt, 0) AS DECIMAL(18,2)) AS amount_30d
FROM a LEFT JOIN b ON a.cm = b.cm
"""


def arpu_arppu_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly active viewers, payers, revenue, revenue per active and per paying user."""
    active = (read_table(spark, data_dir, "watch_logs")
              .groupBy(month_of("event_at").alias("month"))
              .agg(F.count_distinct("user_id").alias("_active")))
    paying = (_paid(spark, data_dir).groupBy(month_of("paid_at").alias("month"))
              .agg(F.sum("amount").alias("_revenue"), F.count_distinct("user_id").alias("_payers")))
    zero = F.lit(0).cast("bigint")
    n_active = F.coalesce("_active", zero)
    n_payers = F.coalesce("_payers", zero)
    revenue = F.coalesce(F.col("_revenue"), _zero_money()).cast("decimal(18,2)")
    return active.join(paying, "month", "full").select(
        "month", n_active.alias("n_active"), n_payers.alias("n_payers"), revenue.alias("revenue"),
        F.when(n_active > 0, revenue.cast("double") / n_active).alias("arpu"),
        F.when(n_payers > 0, revenue.cast("double") / n_payers).alias("arppu"))


ARPU_ARPPU_MONTHLY_SQL = "WITH " + ORDERS_CTE + """,
a AS (SELECT strftime(event_at, '%Y-%m') AS month, COUNT(DISTINCT user_id) AS n_active FROM watch_logs GROUP BY 1),
p AS (SELECT strftime(paid_at, '%Y-%m') AS month, SUM(amount) AS revenue, COUNT(DISTINCT user_id) AS n_payers
      FROM orders_now WHERE paid_at IS NOT NULL GROUP BY 1),
m AS (SELECT month FROM a UNION SELECT month FROM p)
SELECT m.month, COALESCE(a.n_active, 0) AS n_active, COALESCE(p.n_payers, 0) AS n_payers,
       CAST(COALESCE(p.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CAST(COALESCE(p.revenue, 0) AS DOUBLE) / NULLIF(COALESCE(a.n_active, 0), 0) AS arpu,
       CAST(COALESCE(p.revenue, 0) AS DOUBLE) / NULLIF(COALESCE(p.n_payers, 0), 0) AS arppu
FROM m LEFT JOIN a ON a.month = m.month LEFT JOIN p ON p.month = m.month
"""


def refund_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid and refunded orders and money per payment channel."""
    return (_paid(spark, data_dir).groupBy("pay_channel")
            .agg(F.count(F.lit(1)).alias("n_paid"),
                 F.count(F.when(_refunded(), 1)).alias("n_refunded"),
                 F.sum("amount").cast("decimal(18,2)").alias("paid_amount"),
                 _money_sum(F.when(_refunded(), F.col("amount"))).alias("refunded_amount"))
            .select("pay_channel", "n_paid", "n_refunded",
                    (F.col("n_refunded") / F.col("n_paid")).alias("refund_rate"),
                    "paid_amount", "refunded_amount"))


REFUND_RATE_BY_CHANNEL_SQL = "WITH " + ORDERS_CTE + """
SELECT pay_channel, COUNT(*) AS n_paid, COUNT(*) FILTER (WHERE refunded_at IS NOT NULL) AS n_refunded,
       COUNT(*) FILTER (WHERE refunded_at IS NOT NULL) / COUNT(*) AS refund_rate,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS paid_amount,
       CAST(COALESCE(SUM(amount) FILTER (WHERE refunded_at IS NOT NULL), 0) AS DECIMAL(18,2)) AS refunded_amount
FROM orders_now WHERE paid_at IS NOT NULL GROUP BY 1
"""


def recharge_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of order start: orders reaching each status, missing created
    rows, and orders still only created."""
    state = order_state_of(read_table(spark, data_dir, "recharges"))
    reached = {s: F.col(f"{s}_at").isNotNull() for s in STATUSES}
    start = F.least(*[F.col(f"{s}_at") for s in STATUSES])
    only_created = reached["created"] & ~(reached["paid"] | reached["failed"] | reached["closed"]
                                           | reached["refunded"])
    return state.groupBy(month_of(start).alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        *[F.count(F.when(reached[s], 1)).alias(f"n_{s}") for s in STATUSES],
        F.count(F.when(~reached["created"], 1)).alias("n_missing_created"),
        F.count(F.when(only_created, 1)).alias("n_pending"))


RECHARGE_STATUS_FUNNEL_SQL = """
WITH o AS (SELECT order_no, MIN(status_at) AS start,
                  bool_or(status = 'created') AS hc, bool_or(status = 'paid') AS hp,
                  bool_or(status = 'failed') AS hf, bool_or(status = 'closed') AS hcl,
                  bool_or(status = 'refunded') AS hr, bool_and(status = 'created') AS only_created
           FROM recharges GROUP BY 1)
SELECT strftime(start, '%Y-%m') AS month, COUNT(*) AS n_orders,
       COUNT(*) FILTER (WHERE hc) AS n_created, COUNT(*) FILTER (WHERE hp) AS n_paid,
       COUNT(*) FILTER (WHERE hf) AS n_failed, COUNT(*) FILTER (WHERE hcl) AS n_closed,
       COUNT(*) FILTER (WHERE hr) AS n_refunded, COUNT(*) FILTER (WHERE NOT hc) AS n_missing_created,
       COUNT(*) FILTER (WHERE only_created) AS n_pending
FROM o GROUP BY 1
"""


def user_lifetime_recharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paying user: orders, paid, refunded and net money, kept coins, first and last payment."""
    out = _paid(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("amount").cast("decimal(18,2)").alias("paid_amount"),
        _money_sum(F.when(_refunded(), F.col("amount"))).alias("refunded_amount"),
        F.coalesce(F.sum(F.when(~_refunded(), F.col("coins"))), F.lit(0)).cast("bigint").alias("coins"),
        F.min("paid_at").alias("first_paid_at"),
        F.max("paid_at").alias("last_paid_at"))
    return out.select("user_id", "n_orders", "paid_amount", "refunded_amount",
                      (F.col("paid_amount") - F.col("refunded_amount")).cast("decimal(18,2)").alias("net_amount"),
                      "coins", "first_paid_at", "last_paid_at")


USER_LIFETIME_RECHARGE_SQL = "WITH " + ORDERS_CTE + """,
u AS (SELECT user_id, COUNT(*) AS n_orders, CAST(SUM(amount) AS DECIMAL(18,2)) AS paid_amount,
             CAST(COALESCE(SUM(amount) FILTER (WHERE refunded_at IS NOT NULL), 0) AS DECIMAL(18,2)) AS refunded_amount,
             CAST(COALESCE(SUM(coins) FILTER (WHERE refunded_at IS NULL), 0) AS BIGINT) AS coins,
             MIN(paid_at) AS first_paid_at, MAX(paid_at) AS last_paid_at
      FROM orders_now WHERE paid_at IS NOT NULL GROUP BY 1)
SELECT user_id, n_orders, paid_amount, refunded_amount,
       CAST(paid_amount - refunded_amount AS DECIMAL(18,2)) AS net_amount, coins, first_paid_at, last_paid_at
FROM u
"""


def cohort_revenue_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net paid money by registration-month cohort and months since registration.

    Orders are first summed per (user, paid month), so the join with
    accounts moves one row per user and month.
    """
    per_user_month = (_paid(spark, data_dir)
                      .groupBy("user_id", month_index("paid_at").alias("_pm"))
                      .agg(F.sum(F.when(~_refunded(), F.col("amount")).otherwise(F.lit(0))).alias("_net")))
    accounts = read_table(spark, data_dir, "accounts").select(
        "user_id", month_index("registered_at").alias("_rm"), month_of("registered_at").alias("cohort_month"))
    return (per_user_month.join(accounts, "user_id")
            .groupBy("cohort_month", (F.col("_pm") - F.col("_rm")).cast("int").alias("month_offset"))
            .agg(F.count_distinct("user_id").alias("n_payers"),
                 F.sum("_net").cast("decimal(18,2)").alias("net_amount")))


COHORT_REVENUE_MATRIX_SQL = "WITH " + ORDERS_CTE + """,
p AS (SELECT o.*, a.registered_at FROM orders_now o JOIN accounts a ON a.user_id = o.user_id
      WHERE o.paid_at IS NOT NULL)
SELECT strftime(registered_at, '%Y-%m') AS cohort_month,
       CAST((year(paid_at) * 12 + month(paid_at)) - (year(registered_at) * 12 + month(registered_at)) AS INTEGER)
         AS month_offset,
       COUNT(DISTINCT user_id) AS n_payers,
       CAST(SUM(amount) - COALESCE(SUM(amount) FILTER (WHERE refunded_at IS NOT NULL), 0) AS DECIMAL(18,2))
         AS net_amount
FROM p GROUP BY 1, 2
"""


def coin_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose gift spending exceeds the coins they bought (and kept) in the data."""
    from sightline.plans.gifts import transactions_of

    bought = (_paid(spark, data_dir).filter(~_refunded())
              .groupBy("user_id").agg(F.sum("coins").alias("_bought")))
    spent = (transactions_of(read_table(spark, data_dir, "gift_sends"))
             .groupBy(F.col("sender_id").alias("user_id")).agg(F.sum("coins").alias("_spent")))
    zero = F.lit(0).cast("bigint")
    b = F.coalesce("_bought", zero)
    s = F.coalesce("_spent", zero)
    return (bought.join(spent, "user_id", "full")
            .select("user_id", b.alias("coins_bought"), s.alias("coins_spent"), (s - b).alias("gap"))
            .filter(F.col("gap") > 0))


COIN_BALANCE_CHECK_SQL = "WITH " + ORDERS_CTE + """,
b AS (SELECT user_id, SUM(coins) AS cb FROM orders_now
      WHERE paid_at IS NOT NULL AND refunded_at IS NULL GROUP BY 1),
s AS (SELECT sender_id AS user_id, SUM(CAST(quantity AS BIGINT) * unit_coins) AS cs
      FROM (SELECT DISTINCT * FROM gift_sends) GROUP BY 1),
j AS (SELECT COALESCE(b.user_id, s.user_id) AS user_id, CAST(COALESCE(b.cb, 0) AS BIGINT) AS coins_bought,
             CAST(COALESCE(s.cs, 0) AS BIGINT) AS coins_spent
      FROM b FULL OUTER JOIN s ON b.user_id = s.user_id)
SELECT user_id, coins_bought, coins_spent, coins_spent - coins_bought AS gap FROM j
WHERE coins_spent > coins_bought
"""


def churned_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payers of each month who neither watch nor pay in the next month.

    Activity is reduced to distinct (user, month) pairs; the last month
    holding any payment or event is left out since its next month is unseen.
    """
    paid = _paid(spark, data_dir)
    logs = read_table(spark, data_dir, "watch_logs")
    payers = paid.select("user_id", month_index("paid_at").alias("_m")).distinct()
    active = (logs.filter(F.col("user_id").isNotNull())
              .select("user_id", month_index("event_at").alias("_m"))
              .unionByName(payers).distinct()
              .select("user_id", (F.col("_m") - 1).alias("_m"), F.lit(True).alias("_next_active")))
    # An order's paid time is its one paid status row (copies are equal), so the
    # last month comes straight from the raw status rows, without merging orders.
    raw_paid = read_table(spark, data_dir, "recharges").filter(F.col("status") == "paid")
    last_month = (raw_paid.select(month_index("status_at").alias("_m"))
                  .unionByName(logs.select(month_index("event_at").alias("_m")))
                  .agg(F.max("_m")).scalar())
    return (payers.filter(F.col("_m") != last_month)
            .join(active, ["user_id", "_m"], "left")
            .groupBy("_m")
            .agg(F.count(F.lit(1)).alias("n_payers"),
                 F.count(F.when(F.col("_next_active").isNull(), 1)).alias("n_churned"))
            .select(month_label("_m").alias("month"), "n_payers", "n_churned",
                    (F.col("n_churned") / F.col("n_payers")).alias("churn_rate")))


CHURNED_PAYERS_SQL = "WITH " + ORDERS_CTE + """,
pay AS (SELECT DISTINCT user_id, strftime(paid_at, '%Y-%m') AS m FROM orders_now WHERE paid_at IS NOT NULL),
act AS (SELECT DISTINCT user_id, strftime(event_at, '%Y-%m') AS m FROM watch_logs WHERE user_id IS NOT NULL
        UNION SELECT user_id, m FROM pay),
lastm AS (SELECT MAX(m) AS lm FROM (SELECT strftime(paid_at, '%Y-%m') AS m FROM orders_now WHERE paid_at IS NOT NULL
                                     UNION ALL SELECT strftime(event_at, '%Y-%m') FROM watch_logs)),
nx AS (SELECT user_id, m, strftime(strptime(m || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m') AS nm FROM pay)
SELECT nx.m AS month, COUNT(*) AS n_payers, COUNT(*) FILTER (WHERE act.user_id IS NULL) AS n_churned,
       COUNT(*) FILTER (WHERE act.user_id IS NULL) / COUNT(*) AS churn_rate
FROM nx CROSS JOIN lastm LEFT JOIN act ON act.user_id = nx.user_id AND act.m = nx.nm
WHERE nx.m <> lastm.lm GROUP BY 1
"""
