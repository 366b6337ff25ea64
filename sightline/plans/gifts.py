"""Jobs over gift transactions: ledger, daily and monthly income, settlements,
rankings, spending concentration and price checks.

Rows of ``gift_sends`` with an equal txn_id are copies, so the ledger keeps
one row per txn_id (a shuffle on txn_id, which has no hot values).  Income
is aggregated per (streamer or sender, month) before any dimension join, so
joins see one row per key and month, never one row per transaction; hot
streamers and senders are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.columns import coins, day_of, hours_between, month_index, month_label, month_of
from sightline.operators.selection import top_k_sum
from sightline.operators.topk import top_k_per_group
from sightline.plans.live import sessions_of
from sightline.sources.tables import read_table

GIFT_COLUMNS = ["txn_id", "sender_id", "streamer_id", "session_id", "gift_id", "quantity",
                "unit_coins", "channel", "sent_at"]


def transactions_of(raw: DataFrame) -> DataFrame:
    """One row per txn_id with its coins (quantity times unit price, 64-bit)."""
    return raw.dropDuplicates(["txn_id"]).withColumn("coins", coins())


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions_of(read_table(spark, data_dir, "gift_sends"))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    # The catalog holds one row per gift on offer (150, not growing with
    # traffic), so broadcasting it is bounded.
    return F.broadcast(read_table(spark, data_dir, "gift_catalog"))


def gift_ledger_of(raw: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ledger, unknown gift ids): one row per transaction with coins, whether
    the gift is in the catalog and its list price."""
    prices = catalog.select("gift_id", F.col("price_coins").alias("list_price"), F.lit(True).alias("_known"))
    ledger = (transactions_of(raw.select(*GIFT_COLUMNS)).join(prices, "gift_id", "left")
              .select(*GIFT_COLUMNS, "coins",
                      F.coalesce("_known", F.lit(False)).alias("known_gift"), "list_price"))
    unknown = ledger.filter(~F.col("known_gift")).select("gift_id").distinct()
    return ledger, unknown


def gift_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated gift ledger with coins and catalog match."""
    return gift_ledger_of(read_table(spark, data_dir, "gift_sends", declared=True),
                          _catalog(spark, data_dir))[0]


GIFT_LEDGER_SQL = """
SELECT g.txn_id, g.sender_id, g.streamer_id, g.session_id, g.gift_id, g.quantity, g.unit_coins,
       g.channel, g.sent_at, CAST(g.quantity AS BIGINT) * g.unit_coins AS coins,
       c.gift_id IS NOT NULL AS known_gift, c.price_coins AS list_price
FROM (SELECT DISTINCT * FROM gift_sends) g LEFT JOIN gift_catalog c ON c.gift_id = g.gift_id
"""

# Deduplicated transactions with their coins, for the oracles.
TXN_CTE = """
g AS (SELECT *, CAST(quantity AS BIGINT) * unit_coins AS coins FROM (SELECT DISTINCT * FROM gift_sends))
"""


def daily_gift_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, senders, streamers, coins and off-air coins per day."""
    return _txns(spark, data_dir).groupBy(day_of("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.count_distinct("sender_id").alias("n_senders"),
        F.count_distinct("streamer_id").alias("n_streamers"),
        F.sum("coins").alias("coins"),
        F.coalesce(F.sum(F.when(F.col("session_id").isNull(), F.col("coins"))), F.lit(0)).cast("bigint")
        .alias("off_air_coins"))


DAILY_GIFT_REVENUE_SQL = "WITH " + TXN_CTE + """
SELECT CAST(sent_at AS DATE) AS day, COUNT(*) AS n_txn, COUNT(DISTINCT sender_id) AS n_senders,
       COUNT(DISTINCT streamer_id) AS n_streamers, CAST(SUM(coins) AS BIGINT) AS coins,
       CAST(COALESCE(SUM(coins) FILTER (WHERE session_id IS NULL), 0) AS BIGINT) AS off_air_coins
FROM g GROUP BY 1
"""


def _per_streamer_sender_month(txns: DataFrame) -> DataFrame:
    return (txns.groupBy("streamer_id", month_of("sent_at").alias("month"), "sender_id")
            .agg(F.sum("coins").alias("coins"), F.count(F.lit(1)).alias("n_txn")))


def streamer_gift_income_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coins, transactions, senders and top sender per streamer and month."""
    pairs = _per_streamer_sender_month(_txns(spark, data_dir))
    out = pairs.groupBy("streamer_id", "month").agg(
        F.sum("coins").alias("coins"),
        F.sum("n_txn").cast("bigint").alias("n_txn"),
        F.count(F.lit(1)).alias("n_senders"),
        F.max(F.struct(F.col("coins"), (-F.col("sender_id")).alias("_neg"), F.col("sender_id"))).alias("_top"))
    return out.select("streamer_id", "month", "coins", "n_txn", "n_senders",
                      F.col("_top.sender_id").alias("top_sender"))


STREAMER_GIFT_INCOME_MONTHLY_SQL = "WITH " + TXN_CTE + """,
p AS (SELECT streamer_id, strftime(sent_at, '%Y-%m') AS month, sender_id, SUM(coins) AS c, COUNT(*) AS n
      FROM g GROUP BY 1, 2, 3),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY streamer_id, month ORDER BY c DESC, sender_id) AS rn FROM p)
SELECT streamer_id, month, CAST(SUM(c) AS BIGINT) AS coins, CAST(SUM(n) AS BIGINT) AS n_txn,
       COUNT(*) AS n_senders, MAX(CASE WHEN rn = 1 THEN sender_id END) AS top_sender
FROM r GROUP BY 1, 2
"""


def _streamer_month_coins(txns: DataFrame) -> DataFrame:
    return txns.groupBy("streamer_id", month_of("sent_at").alias("month")).agg(F.sum("coins").alias("coins"))


def streamer_monthly_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signed streamer and month: coins received, the streamer's contractual
    share and the platform's remainder."""
    income = _streamer_month_coins(_txns(spark, data_dir))
    streamers = read_table(spark, data_dir, "streamers").select("streamer_id", "agency_id", "revenue_share")
    share = F.col("coins") * F.col("revenue_share")
    return income.join(streamers, "streamer_id").select(
        "streamer_id", "month", "agency_id", "revenue_share", "coins",
        share.alias("streamer_coins"), (F.col("coins") - share).alias("platform_coins"))


STREAMER_MONTHLY_SETTLEMENT_SQL = "WITH " + TXN_CTE + """,
c AS (SELECT streamer_id, strftime(sent_at, '%Y-%m') AS month, CAST(SUM(coins) AS BIGINT) AS coins
      FROM g GROUP BY 1, 2)
SELECT c.streamer_id, c.month, s.agency_id, s.revenue_share, c.coins,
       c.coins * s.revenue_share AS streamer_coins, c.coins - c.coins * s.revenue_share AS platform_coins
FROM c JOIN streamers s ON s.streamer_id = c.streamer_id
"""


def agency_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coins, earning streamers and senders per agency (independents as null) and month."""
    pairs = _per_streamer_sender_month(_txns(spark, data_dir))
    streamers = read_table(spark, data_dir, "streamers").select("streamer_id", "agency_id")
    per_agency = (pairs.join(streamers, "streamer_id")
                  .groupBy("agency_id", "month")
                  .agg(F.sum("coins").alias("coins"),
                       F.count_distinct("streamer_id").alias("n_streamers"),
                       F.count_distinct("sender_id").alias("n_senders")))
    agencies = read_table(spark, data_dir, "agencies").select("agency_id", "agency_name", "tier")
    return per_agency.join(agencies, "agency_id", "left").select(
        "agency_id", "month", "agency_name", "tier", "coins", "n_streamers", "n_senders")


AGENCY_MONTHLY_REVENUE_SQL = "WITH " + TXN_CTE + """,
j AS (SELECT g.*, s.agency_id, strftime(g.sent_at, '%Y-%m') AS month
      FROM g JOIN streamers s ON s.streamer_id = g.streamer_id)
SELECT j.agency_id, j.month, a.agency_name, a.tier, CAST(SUM(j.coins) AS BIGINT) AS coins,
       COUNT(DISTINCT j.streamer_id) AS n_streamers, COUNT(DISTINCT j.sender_id) AS n_senders
FROM j LEFT JOIN agencies a ON a.agency_id = j.agency_id GROUP BY 1, 2, 3, 4
"""


def top_streamers_per_category_month(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k streamers with most gift coins per streamer category and month."""
    income = _streamer_month_coins(_txns(spark, data_dir))
    streamers = read_table(spark, data_dir, "streamers").select("streamer_id", "category")
    ranked = top_k_per_group(income.join(streamers, "streamer_id"), ["month", "category"],
                             [F.col("coins").desc(), F.col("streamer_id").asc()], k)
    return ranked.select("month", "category", "pos", "streamer_id", "coins")


TOP_STREAMERS_PER_CATEGORY_MONTH_SQL = "WITH " + TXN_CTE + """,
c AS (SELECT strftime(g.sent_at, '%Y-%m') AS month, s.category, g.streamer_id,
             CAST(SUM(g.coins) AS BIGINT) AS coins
      FROM g JOIN streamers s ON s.streamer_id = g.streamer_id GROUP BY 1, 2, 3),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month, category ORDER BY coins DESC, streamer_id) AS pos FROM c)
SELECT month, category, CAST(pos AS INTEGER) AS pos, streamer_id, coins FROM r WHERE pos <= 5
"""


def _sender_month(txns: DataFrame) -> DataFrame:
    return (txns.groupBy(month_of("sent_at").alias("month"), "sender_id")
            .agg(F.sum("coins").alias("coins"), F.count_distinct("streamer_id").alias("n_streamers")))


def top_spenders_monthly(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k senders who spent most coins per month."""
    ranked = top_k_per_group(_sender_month(_txns(spark, data_dir)), ["month"],
                             [F.col("coins").desc(), F.col("sender_id").asc()], k)
    return ranked.select("month", "pos", "sender_id", "coins", "n_streamers")


TOP_SPENDERS_MONTHLY_SQL = "WITH " + TXN_CTE + """,
c AS (SELECT strftime(sent_at, '%Y-%m') AS month, sender_id, CAST(SUM(coins) AS BIGINT) AS coins,
             COUNT(DISTINCT streamer_id) AS n_streamers FROM g GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY coins DESC, sender_id) AS pos FROM c)
SELECT month, CAST(pos AS INTEGER) AS pos, sender_id, coins, n_streamers FROM r WHERE pos <= 20
"""


def spender_concentration(spark: SparkSession, data_dir: str, top_percent: int = 1) -> DataFrame:
    """Share of each month's coins from its top ``top_percent`` percent of senders.

    k = ceil(n_senders * top_percent / 100) grows with the data, so the top
    senders are not ranked in one window; ``top_k_sum`` selects the k-th
    largest sender total exactly with bounded histograms instead.
    """
    per_sender = (_txns(spark, data_dir)
                  .groupBy(month_of("sent_at").alias("month"), "sender_id")
                  .agg(F.sum("coins").alias("coins")))
    # One group per calendar month of the data, so the per-month selection
    # state is small enough to broadcast.
    sums = top_k_sum(per_sender, ["month"], "coins",
                     lambda n: F.ceil(n * top_percent / 100.0), broadcast_groups=True)
    return sums.select(
        "month", F.col("n").alias("n_senders"), F.col("total").alias("coins"), "k",
        F.col("top_sum").alias("top_coins"),
        F.when(F.col("total") != 0, F.col("top_sum") / F.col("total")).alias("top_share"))


SPENDER_CONCENTRATION_SQL = "WITH " + TXN_CTE + """,
c AS (SELECT strftime(sent_at, '%Y-%m') AS month, sender_id, SUM(coins) AS coins FROM g GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY coins DESC, sender_id) AS rn,
             COUNT(*) OVER (PARTITION BY month) AS n FROM c)
SELECT month, COUNT(*) AS n_senders, CAST(SUM(coins) AS BIGINT) AS coins,
       CAST(ceil(COUNT(*) / 100.0) AS BIGINT) AS k,
       CAST(SUM(coins) FILTER (WHERE rn <= ceil(n / 100.0)) AS BIGINT) AS top_coins,
       SUM(coins) FILTER (WHERE rn <= ceil(n / 100.0)) / NULLIF(SUM(coins), 0) AS top_share
FROM r GROUP BY month
"""


def gift_popularity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, units, coins and senders per gift and month, with catalog name."""
    per_gift = (_txns(spark, data_dir)
                .groupBy("gift_id", month_of("sent_at").alias("month"))
                .agg(F.count(F.lit(1)).alias("n_txn"),
                     F.sum(F.col("quantity").cast("bigint")).alias("units"),
                     F.sum("coins").alias("coins"),
                     F.count_distinct("sender_id").alias("n_senders")))
    names = _catalog(spark, data_dir).select("gift_id", "gift_name", "category")
    return per_gift.join(names, "gift_id", "left").select(
        "gift_id", "month", "gift_name", "category", "n_txn", "units", "coins", "n_senders")


GIFT_POPULARITY_MONTHLY_SQL = "WITH " + TXN_CTE + """
SELECT g.gift_id, strftime(g.sent_at, '%Y-%m') AS month, c.gift_name, c.category, COUNT(*) AS n_txn,
       CAST(SUM(g.quantity) AS BIGINT) AS units, CAST(SUM(g.coins) AS BIGINT) AS coins,
       COUNT(DISTINCT g.sender_id) AS n_senders
FROM g LEFT JOIN gift_catalog c ON c.gift_id = g.gift_id GROUP BY 1, 2, 3, 4
"""


def gift_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog gift: price mismatches, free sends and sends outside the sale window."""
    catalog = _catalog(spark, data_dir).select("gift_id", "price_coins", "online_at", "offline_at")
    j = _txns(spark, data_dir).join(catalog, "gift_id")
    outside = (F.col("sent_at") < F.col("online_at")) | (
        F.col("offline_at").isNotNull() & (F.col("sent_at") >= F.col("offline_at")))
    return j.groupBy("gift_id", "price_coins").agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.count(F.when(F.col("unit_coins") != F.col("price_coins"), 1)).alias("n_mismatch"),
        F.count(F.when((F.col("unit_coins") == 0) & (F.col("price_coins") > 0), 1)).alias("n_free"),
        F.min("unit_coins").alias("min_unit"),
        F.max("unit_coins").alias("max_unit"),
        F.count(F.when(outside, 1)).alias("n_outside"))


GIFT_PRICE_CHECK_SQL = "WITH " + TXN_CTE + """
SELECT c.gift_id, c.price_coins, COUNT(*) AS n_txn,
       COUNT(*) FILTER (WHERE g.unit_coins <> c.price_coins) AS n_mismatch,
       COUNT(*) FILTER (WHERE g.unit_coins = 0 AND c.price_coins > 0) AS n_free,
       MIN(g.unit_coins) AS min_unit, MAX(g.unit_coins) AS max_unit,
       COUNT(*) FILTER (WHERE g.sent_at < c.online_at
                        OR (c.offline_at IS NOT NULL AND g.sent_at >= c.offline_at)) AS n_outside
FROM g JOIN gift_catalog c ON c.gift_id = g.gift_id GROUP BY 1, 2
"""


def gifts_outside_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gifts tagged with a show that is unknown, another streamer's, or not on air."""
    txns = _txns(spark, data_dir).filter(F.col("session_id").isNotNull())
    shows = (read_table(spark, data_dir, "live_sessions").dropDuplicates(["session_id"])
             .select("session_id", F.col("streamer_id").alias("_show_streamer"), "started_at", "ended_at",
                     F.lit(True).alias("_known")))
    reason = (F.when(F.col("_known").isNull(), "unknown_session")
              .when(F.col("_show_streamer") != F.col("streamer_id"), "other_streamer")
              .when(F.col("sent_at") < F.col("started_at"), "before_start")
              .when(F.col("ended_at").isNotNull() & (F.col("sent_at") > F.col("ended_at")), "after_end"))
    return (txns.join(shows, "session_id", "left")
            .select("txn_id", "session_id", "streamer_id", "sent_at", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


GIFTS_OUTSIDE_LIVE_SQL = "WITH " + TXN_CTE + """,
s AS (SELECT DISTINCT session_id, streamer_id AS sst, started_at, ended_at FROM live_sessions),
x AS (SELECT g.txn_id, g.session_id, g.streamer_id, g.sent_at,
             CASE WHEN s.session_id IS NULL THEN 'unknown_session'
                  WHEN s.sst <> g.streamer_id THEN 'other_streamer'
                  WHEN g.sent_at < s.started_at THEN 'before_start'
                  WHEN s.ended_at IS NOT NULL AND g.sent_at > s.ended_at THEN 'after_end' END AS reason
      FROM g LEFT JOIN s ON s.session_id = g.session_id WHERE g.session_id IS NOT NULL)
SELECT * FROM x WHERE reason IS NOT NULL
"""


def approx_distinct_gifters_monthly(spark: SparkSession, data_dir: str, lg_size: int = 14) -> DataFrame:
    """Per streamer and month: distinct senders estimated by sketches and exact coins.

    A sketch grows with its senders up to 2^``lg_size`` entries, so the many
    streamers with few senders cost little.
    """
    return (_txns(spark, data_dir)
            .groupBy("streamer_id", month_of("sent_at").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("sender_id", lg_size)).alias("n_senders"),
                 F.sum("coins").alias("coins")))


# Quantities of one send that count as a combo: anything above the single
# picks 1..9 (the platform's combo buttons send 10, 66, 99, 188, 520 or 1314).
COMBO_MIN_QUANTITY = 10


def gift_combo_usage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combo sends per month and combo size: transactions, senders, coins and
    the share of the month's gift coins they brought.

    Coins are summed per (month, quantity) over all sends first; the month
    total is then a window over those few rows.
    """
    per_size = (_txns(spark, data_dir)
                .groupBy(month_of("sent_at").alias("month"), "quantity")
                .agg(F.count(F.lit(1)).alias("n_txn"),
                     F.count_distinct("sender_id").alias("n_senders"),
                     F.sum("coins").alias("coins")))
    month_total = F.sum("coins").over(Window.partitionBy("month"))
    return (per_size.withColumn("coin_share", F.when(month_total != 0, F.col("coins") / month_total))
            .filter(F.col("quantity") >= COMBO_MIN_QUANTITY)
            .select("month", "quantity", "n_txn", "n_senders", "coins", "coin_share"))


GIFT_COMBO_USAGE_MONTHLY_SQL = "WITH " + TXN_CTE + """,
a AS (SELECT strftime(sent_at, '%Y-%m') AS month, quantity, COUNT(*) AS n_txn,
             COUNT(DISTINCT sender_id) AS n_senders, CAST(SUM(coins) AS BIGINT) AS coins
      FROM g GROUP BY 1, 2)
SELECT month, quantity, n_txn, n_senders, coins,
       coins / NULLIF(SUM(coins) OVER (PARTITION BY month), 0) AS coin_share
FROM a QUALIFY quantity >= 10
"""


def session_gift_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gift income of every live show: transactions, senders, coins, and coins
    per hour on air (null when the show has no valid length).

    Gifts are summed per show map-side before the one-to-one join with the
    de-duplicated shows; gifts naming an unknown show are left out here
    and reported by ``gifts_outside_live``.
    """
    per_show = (_txns(spark, data_dir).filter(F.col("session_id").isNotNull())
                .groupBy("session_id").agg(
                    F.count(F.lit(1)).alias("n_txn"),
                    F.count_distinct("sender_id").alias("n_senders"),
                    F.sum("coins").alias("coins")))
    shows = sessions_of(read_table(spark, data_dir, "live_sessions")).select(
        "session_id", "streamer_id",
        F.when(F.col("ended_at") >= F.col("started_at"),
               hours_between("started_at", "ended_at")).alias("live_hours"))
    zero = F.lit(0).cast("bigint")
    coins_total = F.coalesce("coins", zero)
    return shows.join(per_show, "session_id", "left").select(
        "session_id", "streamer_id", "live_hours",
        F.coalesce("n_txn", zero).alias("n_txn"),
        F.coalesce("n_senders", zero).alias("n_senders"),
        coins_total.alias("coins"),
        F.try_divide(coins_total.cast("double"), F.col("live_hours")).alias("coins_per_live_hour"))


SESSION_GIFT_REVENUE_SQL = "WITH " + TXN_CTE + """,
s AS (SELECT DISTINCT session_id, streamer_id,
             CASE WHEN ended_at >= started_at
                  THEN date_diff('microsecond', started_at, ended_at) / 3600000000.0 END AS live_hours
      FROM live_sessions),
a AS (SELECT session_id, COUNT(*) AS n_txn, COUNT(DISTINCT sender_id) AS n_senders, SUM(coins) AS coins
      FROM g WHERE session_id IS NOT NULL GROUP BY 1)
SELECT s.session_id, s.streamer_id, s.live_hours, COALESCE(a.n_txn, 0) AS n_txn,
       COALESCE(a.n_senders, 0) AS n_senders, CAST(COALESCE(a.coins, 0) AS BIGINT) AS coins,
       CAST(COALESCE(a.coins, 0) AS DOUBLE) / NULLIF(s.live_hours, 0) AS coins_per_live_hour
FROM s LEFT JOIN a ON a.session_id = s.session_id
"""


def gifter_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders of each month and how many of them send again the next month.

    Transactions are reduced to distinct (sender, month) pairs, and each
    pair looks up the sender's pair of the following month with an equi-join,
    so a heavy sender contributes one row per month.  The last month holding
    any gift is left out, since its next month is unseen.
    """
    raw = read_table(spark, data_dir, "gift_sends")
    sender_months = transactions_of(raw).select("sender_id", month_index("sent_at").alias("_m")).distinct()
    # Copies do not change a maximum, so the last month comes from the raw rows.
    last_month = raw.agg(F.max(month_index("sent_at"))).scalar()
    following = sender_months.select("sender_id", (F.col("_m") - 1).alias("_m"), F.lit(True).alias("_again"))
    return (sender_months.filter(F.col("_m") != last_month)
            .join(following, ["sender_id", "_m"], "left")
            .groupBy("_m")
            .agg(F.count(F.lit(1)).alias("n_senders"), F.count("_again").alias("n_retained"))
            .select(month_label("_m").alias("month"), "n_senders", "n_retained",
                    (F.col("n_retained") / F.col("n_senders")).alias("retention")))


GIFTER_RETENTION_MONTHLY_SQL = "WITH " + TXN_CTE + """,
sm AS (SELECT DISTINCT sender_id, strftime(sent_at, '%Y-%m') AS m FROM g),
lastm AS (SELECT MAX(m) AS lm FROM sm),
nx AS (SELECT sender_id, m, strftime(strptime(m || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m') AS nm FROM sm)
SELECT nx.m AS month, COUNT(*) AS n_senders, COUNT(sm.sender_id) AS n_retained,
       COUNT(sm.sender_id) / COUNT(*) AS retention
FROM nx CROSS JOIN lastm LEFT JOIN sm ON sm.sender_id = nx.sender_id AND sm.m = nx.nm
WHERE nx.m <> lastm.lm GROUP BY 1
"""


# Lower bounds (in coins spent per month) of the spender tiers after the first.
SPENDER_TIER_BOUNDS = (100, 1000, 10000, 100000)


def _tier_labels(bounds: tuple[int, ...]) -> list[tuple[int, str]]:
    """(lower bound, label) per tier: '0-99', '100-999', ..., '100000+'."""
    lows = (0, *bounds)
    return [(lo, f"{lo}-{hi - 1}" if hi else f"{lo}+") for lo, hi in zip(lows, (*bounds, None))]


def spender_tiers_monthly(spark: SparkSession, data_dir: str,
                          bounds: tuple[int, ...] = SPENDER_TIER_BOUNDS) -> DataFrame:
    """Senders and coins per month and spending tier (coins a sender spent on
    gifts in the month), with the tier's share of the month's coins.

    Coins are summed per (sender, month) with a map-side combined
    aggregation, so a heavy sender becomes one row per month before the
    tiers are counted; the share divides by a month total taken over the
    few tier rows.
    """
    per_sender = _txns(spark, data_dir).groupBy("sender_id", month_of("sent_at").alias("month")).agg(
        F.sum("coins").alias("_coins"))
    tiers = _tier_labels(bounds)
    order = F.lit(0)
    label = F.lit(tiers[0][1])
    for k, (low, name) in enumerate(tiers[1:], start=1):
        order = F.when(F.col("_coins") >= low, F.lit(k)).otherwise(order)
        label = F.when(F.col("_coins") >= low, F.lit(name)).otherwise(label)
    counted = per_sender.groupBy("month", order.alias("tier_no"), label.alias("tier")).agg(
        F.count(F.lit(1)).alias("n_senders"), F.sum("_coins").alias("coins"))
    month_total = F.sum("coins").over(Window.partitionBy("month"))
    return counted.select("month", F.col("tier_no").cast("int").alias("tier_no"), "tier", "n_senders", "coins",
                          F.try_divide(F.col("coins").cast("double"), month_total.cast("double"))
                          .alias("coin_share"))


SPENDER_TIERS_MONTHLY_SQL = "WITH " + TXN_CTE + """,
s AS (SELECT sender_id, strftime(sent_at, '%Y-%m') AS month, SUM(coins) AS c FROM g GROUP BY 1, 2),
t AS (SELECT month, c,
             CASE WHEN c >= 100000 THEN 4 WHEN c >= 10000 THEN 3 WHEN c >= 1000 THEN 2 WHEN c >= 100 THEN 1
                  ELSE 0 END AS tier_no FROM s)
SELECT month, CAST(tier_no AS INTEGER) AS tier_no,
       CASE tier_no WHEN 0 THEN '0-99' WHEN 1 THEN '100-999' WHEN 2 THEN '1000-9999' WHEN 3 THEN '10000-99999'
                    ELSE '100000+' END AS tier,
       COUNT(*) AS n_senders, CAST(SUM(c) AS BIGINT) AS coins,
       CAST(SUM(c) AS DOUBLE) / NULLIF(CAST(SUM(SUM(c)) OVER (PARTITION BY month) AS DOUBLE), 0) AS coin_share
FROM t GROUP BY month, tier_no
"""
