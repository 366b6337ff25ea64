"""sightline: Spark-native analytics over the business tables of a live video platform.

The library turns raw Parquet tables (accounts, streamers, live shows, watch
logs, gift sends, coin recharges, follows, plus a small order/line-item star
schema and an event table) into clean tables and business reports.  Every job
is a Spark DataFrame plan: filters and projections reach the Parquet scan,
aggregations combine map-side before they shuffle, and custom operators
(sessionization, interval concurrency, top-k, order-statistic selection) are
compositions of built-in Spark operators that split hot keys instead of
funnelling them into one task.
"""

__version__ = "0.1.0"
