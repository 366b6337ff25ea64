"""Getting to know a data folder: revenue by region, profiles of columns and
values, candidate-key checks, orphan orders, top customers and daily event
activity over the order/line-item star schema and the event table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.columns import day_string
from sightline.operators import profile
from sightline.operators.topk import top_k_per_group
from sightline.plans.sql_runner import run_sql
from sightline.sources.tables import read_table

# Monthly orders, distinct customers and exact revenue per region; runs
# unchanged in Spark SQL and DuckDB.
REVENUE_BY_REGION_MONTH_SQL = """
SELECT r_name AS region,
       CAST(year(o_orderdate) AS INT) AS order_year,
       CAST(month(o_orderdate) AS INT) AS order_month,
       COUNT(*) AS n_orders,
       COUNT(DISTINCT o_custkey) AS n_customers,
       CAST(SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM orders
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY 1, 2, 3
"""


def revenue_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly order count, customer count and exact order revenue per region."""
    return run_sql(spark, data_dir, REVENUE_BY_REGION_MONTH_SQL)


def column_profile(spark: SparkSession, data_dir: str, table: str = "orders") -> DataFrame:
    """Rows, nulls and distinct values of every column of ``table``."""
    return profile.column_profile(read_table(spark, data_dir, table))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT({c}) AS n_null, "
    f"COUNT(DISTINCT {c}) AS n_distinct FROM orders"
    for c in ("o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate",
              "o_orderpriority"))


def value_distribution(spark: SparkSession, data_dir: str, table: str = "events",
                       column: str = "event_type") -> DataFrame:
    """Frequency and share of each value of ``table.column``."""
    return profile.value_distribution(read_table(spark, data_dir, table), column)


VALUE_DISTRIBUTION_SQL = """
SELECT CAST(event_type AS VARCHAR) AS value, COUNT(*) AS n,
       COUNT(*) / (SELECT COUNT(*) FROM events) AS share
FROM events GROUP BY 1
"""


def duplicate_key_check(spark: SparkSession, data_dir: str, table: str = "lineitem",
                        key_columns: Sequence[str] = ("l_orderkey", "l_linenumber")) -> DataFrame:
    """Values of a candidate key held by more than one row."""
    return profile.duplicate_keys(read_table(spark, data_dir, table), key_columns)


DUPLICATE_KEY_CHECK_SQL = """
SELECT l_orderkey, l_linenumber, COUNT(*) AS n
FROM lineitem GROUP BY l_orderkey, l_linenumber HAVING COUNT(*) > 1
"""


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose key matches no line item."""
    orders = read_table(spark, data_dir, "orders").select("o_orderkey")
    line_keys = (read_table(spark, data_dir, "lineitem")
                 .select(F.col("l_orderkey").alias("o_orderkey"))
                 .filter(F.col("o_orderkey").isNotNull())
                 .distinct())
    return orders.join(line_keys, "o_orderkey", "left_anti")


ORDERS_WITHOUT_LINES_SQL = """
SELECT o_orderkey FROM orders
WHERE NOT EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey)
"""


def top_customers_per_segment(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k customers with most order revenue per market segment.

    Revenue is summed per customer before the join, so the join and the
    ranking see one row per customer.
    """
    revenue = (read_table(spark, data_dir, "orders")
               .filter(F.col("o_custkey").isNotNull())
               .groupBy(F.col("o_custkey").alias("c_custkey"))
               .agg(F.sum(F.col("o_totalprice").cast("decimal(18,2)")).alias("_revenue")))
    customers = read_table(spark, data_dir, "customer").select("c_custkey", "c_mktsegment")
    ranked = top_k_per_group(
        customers.join(revenue, "c_custkey"), ["c_mktsegment"],
        [F.col("_revenue").desc_nulls_last(), F.col("c_custkey").asc()], k)
    return ranked.select("c_mktsegment", "c_custkey",
                         F.col("_revenue").cast("double").alias("revenue"), "pos")


TOP_CUSTOMERS_PER_SEGMENT_SQL = """
SELECT c_mktsegment, c_custkey, revenue, CAST(pos AS INTEGER) AS pos FROM (
  SELECT c_mktsegment, c_custkey, CAST(rev AS DOUBLE) AS revenue,
         ROW_NUMBER() OVER (PARTITION BY c_mktsegment ORDER BY rev DESC NULLS LAST, c_custkey) AS pos
  FROM (SELECT o_custkey, SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS rev
        FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey) r
  JOIN customer ON c_custkey = o_custkey)
WHERE pos <= 3
"""


def daily_event_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per day and event type."""
    events = read_table(spark, data_dir, "events")
    return (events.groupBy(day_string("ts").alias("day"), "event_type")
                  .agg(F.count(F.lit(1)).alias("n_events"),
                       F.count_distinct("user_id").alias("n_users")))


DAILY_EVENT_ACTIVITY_SQL = """
SELECT strftime(CAST(ts AS DATE), '%Y-%m-%d') AS day, event_type,
       COUNT(*) AS n_events, COUNT(DISTINCT user_id) AS n_users
FROM events GROUP BY 1, 2
"""
