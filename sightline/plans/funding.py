"""Jobs that follow coins from the purchase that brought them to the gift that spent them.

A user's coins are spent in the order in which they were bought.  A refund takes
away what is left of its order at that time.  Gifts may also spend coins bought
before the data begins; no order stands for those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.columns import month_of
from sightline.operators.fifo import ADD, TAKE, WITHDRAW, match_first_in_first_out
from sightline.plans.gifts import streamer_monthly_settlement, transactions_of
from sightline.plans.recharge import current_orders_of
from sightline.sources.tables import read_table

# Decimal places of an order's money while it is summed; exact sums leave no remainder when all coins are gone.
MONEY = "decimal(28,10)"


def paid_orders_of(recharges: DataFrame) -> DataFrame:
    """Paid orders with coins, one row per order_no."""
    return current_orders_of(recharges).filter("paid_at IS NOT NULL AND coins > 0")


def coin_movements_of(orders: DataFrame, gifts: DataFrame) -> DataFrame:
    """Coins leaving paid orders: one row per gift, or refund, and order that it takes coins from.

    ``orders`` are rows of ``paid_orders_of``, ``gifts`` rows of
    ``transactions_of``.  Refunds have a null txn_id.  Coins that no order
    covers have a null ``lot``; otherwise it tells the order's id, amount, coins
    and refunded_at.
    """
    lot = F.struct(F.col("order_no").alias("id"), "amount", "coins", "refunded_at")
    nothing = F.lit(None).cast("bigint")

    def of_orders(step: int, at) -> DataFrame:
        return orders.select(F.col("user_id").alias("owner"), F.lit(step).alias("step"), F.col("coins").alias("units"),
                             lot.alias("lot"), at.alias("at"), nothing.alias("txn_id"), "user_id",
                             nothing.alias("streamer_id"))

    added = of_orders(ADD, F.col("paid_at")).filter("user_id IS NOT NULL")
    refunded = of_orders(WITHDRAW, F.greatest("refunded_at", "paid_at")).filter(
        "lot.refunded_at IS NOT NULL AND user_id IS NOT NULL")
    taken = gifts.filter("coins > 0").select(
        F.col("sender_id").alias("owner"), F.lit(TAKE).alias("step"), F.col("coins").alias("units"),
        F.lit(None).cast(added.schema["lot"].dataType).alias("lot"), F.col("sent_at").alias("at"), "txn_id",
        F.col("sender_id").alias("user_id"), "streamer_id")
    return match_first_in_first_out(added.unionByName(refunded).unionByName(taken), "at", ["lot.id", "txn_id"])


def _movements(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    orders = paid_orders_of(read_table(spark, data_dir, "recharges"))
    return orders, coin_movements_of(orders, transactions_of(read_table(spark, data_dir, "gift_sends")))


def _worth(coins: str) -> F.Column:
    """Money of some of an order's coins."""
    return F.col("lot.amount").cast("double") * F.col(coins) / F.col("lot.coins")


def funding_of(movements: DataFrame) -> DataFrame:
    """Ledger rows of the gifts among ``coin_movements_of``."""
    return movements.filter("txn_id IS NOT NULL").select(
        "txn_id", F.col("lot.id").alias("order_no"), F.col("user_id").alias("sender_id"), "streamer_id",
        F.col("at").alias("sent_at"), F.col("units").alias("coins"),
        F.coalesce(_worth("units"), F.lit(0.0)).alias("amount"),
        F.col("lot.refunded_at").isNotNull().alias("refunded"))


def gift_funding_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which orders paid for each gift, with how many coins and how much money."""
    return funding_of(_movements(spark, data_dir)[1])


def coin_liability_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coins bought, spent, returned and left at the end of each month, and the money that those left stand for.

    What an order or a user has left is known from the months in which it
    changes.  Each change of the money left, and of having coins at all, counts
    in its month, and running sums over the months give the state at their ends.
    """
    orders, movements = _movements(spark, data_dir)
    zero = F.lit(0).cast("bigint")
    bought = orders.filter("user_id IS NOT NULL").select(
        "user_id", F.struct(F.col("order_no").alias("id"), "amount", "coins").alias("lot"),
        month_of("paid_at").alias("month"), F.col("coins").alias("bought"), zero.alias("spent"), zero.alias("returned"))
    left = movements.filter("lot IS NOT NULL").select(
        "user_id", F.struct("lot.id", "lot.amount", "lot.coins").alias("lot"), month_of("at").alias("month"),
        zero.alias("bought"), F.when(F.col("step") == TAKE, F.col("units")).otherwise(0).alias("spent"),
        F.when(F.col("step") == WITHDRAW, F.col("units")).otherwise(0).alias("returned"))
    flows = ["bought", "spent", "returned"]
    change = F.col("bought") - F.col("spent") - F.col("returned")

    def until_now(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)

    by_order = (bought.unionByName(left).groupBy("user_id", "lot", "month").agg(*[F.sum(c).alias(c) for c in flows])
                .withColumn("left", F.sum(change).over(until_now("user_id", "lot")))
                .withColumn("money", _worth("left").cast(MONEY)))
    before = F.lag("money", 1, 0).over(Window.partitionBy("user_id", "lot").orderBy("month"))
    by_user = (by_order.withColumn("money", F.col("money") - before)
               .groupBy("user_id", "month").agg(*[F.sum(c).alias(c) for c in (*flows, "money")])
               .withColumn("holds", (F.sum(change).over(until_now("user_id")) > 0).cast("bigint")))
    held = F.lag("holds", 1, 0).over(Window.partitionBy("user_id").orderBy("month"))
    by_month = (by_user.withColumn("holds", F.col("holds") - held)
                .groupBy("month").agg(*[F.sum(c).alias(c) for c in (*flows, "money", "holds")]))
    months = until_now()  # over one row per month
    return by_month.select(
        "month", *[F.col(c).alias(f"coins_{c}") for c in flows], F.sum(change).over(months).alias("coins_left"),
        F.sum("money").over(months).cast("double").alias("amount_left"), F.sum("holds").over(months).alias("n_holders"))


def refund_clawback_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gift coins of each streamer that were bought with orders refunded later, by month of the refund."""
    refunded = _movements(spark, data_dir)[1].filter("txn_id IS NOT NULL AND lot.refunded_at IS NOT NULL")
    by_streamer = refunded.groupBy("streamer_id", month_of("lot.refunded_at").alias("month")).agg(
        F.count_distinct("txn_id").alias("n_gifts"), F.count_distinct("lot.id").alias("n_orders"),
        F.sum("units").alias("coins"))
    shares = read_table(spark, data_dir, "streamers").select("streamer_id", "revenue_share")
    return by_streamer.join(shares, "streamer_id").select(
        "streamer_id", "month", "n_gifts", "n_orders", "coins",
        (F.col("coins") * F.col("revenue_share")).alias("streamer_coins"))


def monthly_payout_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each streamer is paid per month: its share of gifts less refunded gifts, with debts carried on.

    A debt is how far the running sum of earnings less refunds lies below its
    highest value so far (0 at the start), so no month depends on the result of
    another.
    """
    earned = streamer_monthly_settlement(spark, data_dir).select(
        "streamer_id", "month", F.col("streamer_coins").alias("earned"), F.lit(0.0).alias("clawed_back"))
    clawed = refund_clawback_monthly(spark, data_dir).select(
        "streamer_id", "month", F.lit(0.0).alias("earned"), F.col("streamer_coins").alias("clawed_back"))
    months = (earned.unionByName(clawed).groupBy("streamer_id", "month")
              .agg(F.sum("earned").alias("earned"), F.sum("clawed_back").alias("clawed_back"))
              .filter("earned <> 0 OR clawed_back <> 0"))
    by_month = Window.partitionBy("streamer_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.col("earned") - F.col("clawed_back")).over(so_far)
    balance = F.col("carried_in") + F.col("earned") - F.col("clawed_back")
    return (months.withColumn("_total", total)
            .withColumn("_debt", F.col("_total") - F.greatest(F.max("_total").over(so_far), F.lit(0.0)))
            .withColumn("carried_in", F.lag("_debt", 1, 0.0).over(by_month))
            .select("streamer_id", "month", "earned", "clawed_back", "carried_in",
                    F.greatest(balance, F.lit(0.0)).alias("paid"), F.least(balance, F.lit(0.0)).alias("carried_out")))
