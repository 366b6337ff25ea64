"""Jobs over the follow/unfollow log.

Per (user, streamer) pair the last action decides, an unfollow counting as
later than a follow at the same instant.  The current follow edge is found
with two map-side combined aggregations and one join: the pair's last
unfollow time, then the earliest follow after it.  No step orders a pair's
actions in one task, so a bot that toggles one pair millions of times costs
no more than a short pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.columns import day_of, fold_or_unknown, month_of
from sightline.plans.gifts import transactions_of
from sightline.sources.tables import read_table

PAIR = ["user_id", "streamer_id"]
FOLLOW, UNFOLLOW = "follow", "unfollow"


def _follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follows")


def follow_edges_of(actions: DataFrame) -> DataFrame:
    """Current edges (user_id, streamer_id, followed_at) from an action log.

    followed_at is the earliest follow after the pair's last unfollow (or
    the earliest follow if the pair never unfollowed); a pair is current when
    such a follow exists.  Repeated rows and repeated follows change nothing.
    """
    acts = actions.filter(F.col("action").isin(FOLLOW, UNFOLLOW)).select(*PAIR, "action", "acted_at")
    last_unfollow = (acts.filter(F.col("action") == UNFOLLOW)
                     .groupBy(*PAIR).agg(F.max("acted_at").alias("_last_unfollow")))
    return (acts.filter(F.col("action") == FOLLOW)
            .join(last_unfollow, PAIR, "left")
            .filter(F.col("_last_unfollow").isNull() | (F.col("acted_at") > F.col("_last_unfollow")))
            .groupBy(*PAIR).agg(F.min("acted_at").alias("followed_at")))


def current_follow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who follows whom at the end of the log."""
    return follow_edges_of(read_table(spark, data_dir, "follows", declared=True))


# Current edges as a SQL common table expression (``edges``) for the oracles,
# written with a last-action window rather than the aggregation above.
EDGES_CTE = """
edges AS (
  WITH a AS (SELECT DISTINCT user_id, streamer_id, action, acted_at FROM follows
             WHERE action IN ('follow', 'unfollow')),
  o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, streamer_id
                                     ORDER BY acted_at DESC, CASE action WHEN 'unfollow' THEN 1 ELSE 0 END DESC) AS rn
        FROM a),
  lu AS (SELECT user_id, streamer_id, MAX(acted_at) AS u FROM a WHERE action = 'unfollow' GROUP BY 1, 2)
  SELECT o.user_id, o.streamer_id,
         (SELECT MIN(x.acted_at) FROM a x WHERE x.user_id = o.user_id AND x.streamer_id = o.streamer_id
            AND x.action = 'follow' AND (lu.u IS NULL OR x.acted_at > lu.u)) AS followed_at
  FROM o LEFT JOIN lu ON lu.user_id = o.user_id AND lu.streamer_id = o.streamer_id
  WHERE o.rn = 1 AND o.action = 'follow')
"""

CURRENT_FOLLOW_EDGES_SQL = "WITH " + EDGES_CTE + " SELECT * FROM edges"


def follower_net_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follows, unfollows, net change and acting users per streamer and day."""
    rows = _follows(spark, data_dir).distinct()
    out = rows.groupBy("streamer_id", day_of("acted_at").alias("day")).agg(
        F.count(F.when(F.col("action") == FOLLOW, 1)).alias("n_follows"),
        F.count(F.when(F.col("action") == UNFOLLOW, 1)).alias("n_unfollows"),
        F.count_distinct("user_id").alias("n_users"))
    return out.select("streamer_id", "day", "n_follows", "n_unfollows",
                      (F.col("n_follows") - F.col("n_unfollows")).alias("net"), "n_users")


FOLLOWER_NET_GROWTH_DAILY_SQL = """
SELECT streamer_id, CAST(acted_at AS DATE) AS day,
       COUNT(*) FILTER (WHERE action = 'follow') AS n_follows,
       COUNT(*) FILTER (WHERE action = 'unfollow') AS n_unfollows,
       COUNT(*) FILTER (WHERE action = 'follow') - COUNT(*) FILTER (WHERE action = 'unfollow') AS net,
       COUNT(DISTINCT user_id) AS n_users
FROM (SELECT DISTINCT * FROM follows) GROUP BY 1, 2
"""


def current_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per streamer in the log: current followers, users whose last action was
    an unfollow, and users who ever followed."""
    actions = _follows(spark, data_dir)
    pairs = actions.groupBy(*PAIR).agg(
        F.bool_or(F.col("action") == FOLLOW).alias("_ever"),
        F.max(F.when(F.col("action") == UNFOLLOW, F.col("acted_at"))).alias("_last_unfollow"))
    edges = follow_edges_of(actions).select(*PAIR, F.lit(True).alias("_current"))
    current = F.col("_current").isNotNull()
    return (pairs.join(edges, PAIR, "left")
            .groupBy("streamer_id")
            .agg(F.count(F.when(current, 1)).alias("n_followers"),
                 F.count(F.when(~current & F.col("_last_unfollow").isNotNull(), 1)).alias("n_unfollowed"),
                 F.count(F.when(F.col("_ever"), 1)).alias("n_followers_ever")))


CURRENT_FOLLOWER_COUNTS_SQL = "WITH " + EDGES_CTE + """,
p AS (SELECT user_id, streamer_id, bool_or(action = 'follow') AS ef,
             MAX(acted_at) FILTER (WHERE action = 'unfollow') AS u
      FROM follows GROUP BY 1, 2)
SELECT p.streamer_id, COUNT(e.user_id) AS n_followers,
       COUNT(*) FILTER (WHERE e.user_id IS NULL AND p.u IS NOT NULL) AS n_unfollowed,
       COUNT(*) FILTER (WHERE p.ef) AS n_followers_ever
FROM p LEFT JOIN edges e ON e.user_id = p.user_id AND e.streamer_id = p.streamer_id
GROUP BY 1
"""


def followers_who_gift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per streamer with current followers: how many of them gifted it, and their coins."""
    edges = follow_edges_of(_follows(spark, data_dir)).select(*PAIR)
    gifts = (transactions_of(read_table(spark, data_dir, "gift_sends"))
             .groupBy(F.col("sender_id").alias("user_id"), "streamer_id")
             .agg(F.sum("coins").alias("_coins")))
    out = (edges.join(gifts, PAIR, "left")
           .groupBy("streamer_id")
           .agg(F.count(F.lit(1)).alias("n_followers"),
                F.count("_coins").alias("n_gifting_followers"),
                F.coalesce(F.sum("_coins"), F.lit(0)).cast("bigint").alias("follower_coins")))
    return out.select("streamer_id", "n_followers", "n_gifting_followers",
                      (F.col("n_gifting_followers") / F.col("n_followers")).alias("gifting_share"),
                      "follower_coins")


FOLLOWERS_WHO_GIFT_SQL = "WITH " + EDGES_CTE + """,
g AS (SELECT sender_id AS user_id, streamer_id, SUM(CAST(quantity AS BIGINT) * unit_coins) AS c
      FROM (SELECT DISTINCT * FROM gift_sends) GROUP BY 1, 2)
SELECT e.streamer_id, COUNT(*) AS n_followers, COUNT(g.c) AS n_gifting_followers,
       COUNT(g.c) / COUNT(*) AS gifting_share, CAST(COALESCE(SUM(g.c), 0) AS BIGINT) AS follower_coins
FROM edges e LEFT JOIN g ON g.user_id = e.user_id AND g.streamer_id = e.streamer_id
GROUP BY 1
"""


def follow_source_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow actions per month and source (trimmed, lower-cased, null as
    'unknown'): actions, distinct users and streamers, and the source's share
    of the month's follows.  Exact repeated rows count once.

    The share divides by a month total taken over the already aggregated
    rows (one per month and source label), never over raw actions.
    """
    actions = _follows(spark, data_dir).distinct().filter(F.col("action") == FOLLOW)
    mix = actions.groupBy(month_of("acted_at").alias("month"), fold_or_unknown("source").alias("source")).agg(
        F.count(F.lit(1)).alias("n_follows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("streamer_id").alias("n_streamers"))
    month_total = F.sum("n_follows").over(Window.partitionBy("month"))
    return mix.withColumn("share", F.col("n_follows") / month_total)


FOLLOW_SOURCE_MIX_MONTHLY_SQL = """
SELECT strftime(acted_at, '%Y-%m') AS month,
       CASE WHEN lower(trim(source, ' ' || chr(9))) IS NULL OR lower(trim(source, ' ' || chr(9))) = ''
            THEN 'unknown' ELSE lower(trim(source, ' ' || chr(9))) END AS source,
       COUNT(*) AS n_follows, COUNT(DISTINCT user_id) AS n_users, COUNT(DISTINCT streamer_id) AS n_streamers,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY strftime(acted_at, '%Y-%m')) AS share
FROM (SELECT DISTINCT * FROM follows) WHERE action = 'follow' GROUP BY 1, 2
"""
