"""Run parameterized SQL over the tables of a data folder.

Every ``<name>.parquet`` in the folder is registered as a temp view called
``<name>`` on each call, then the statement runs through ``spark.sql`` with
named parameters bound by Spark (``:name`` for values,
``IDENTIFIER(:name)`` for table or column names), never formatted into the
text.  Spark plans the statement like any DataFrame job.
"""

from __future__ import annotations

import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sightline.sources.sinks import write_table
from sightline.sources.tables import register_tables


def run_sql(spark: SparkSession, data_dir: str, sql: str,
            args: dict[str, Any] | None = None) -> DataFrame:
    """Register the folder's tables and run ``sql`` with bound ``args``."""
    register_tables(spark, data_dir)
    return spark.sql(sql, args=args or {})


def run_sql_report_to(spark: SparkSession, data_dir: str, sql: str, out_path: str,
                      args: dict[str, Any] | None = None, fmt: str = "parquet") -> DataFrame:
    """Run ``sql`` and write its result as a report at ``out_path``; returns the result."""
    result = run_sql(spark, data_dir, sql, args)
    writer_fmt = "csv" if fmt == "csv" else fmt
    if writer_fmt == "csv":
        result.write.mode("overwrite").option("header", True).csv(out_path)
    else:
        write_table(result, out_path, fmt=writer_fmt)
    return result


# Default report: coins and senders per gift category and sending channel for
# gifts sent from :since on, a parameterized statement over the business tables.
GIFT_CHANNEL_REPORT_SQL = """
SELECT c.category AS gift_category,
       g.channel,
       COUNT(DISTINCT g.txn_id) AS n_txn,
       COUNT(DISTINCT g.sender_id) AS n_senders,
       SUM(CAST(g.quantity AS BIGINT) * g.unit_coins) AS coins
FROM (SELECT DISTINCT * FROM gift_sends) g
LEFT JOIN gift_catalog c ON g.gift_id = c.gift_id
WHERE g.sent_at >= :since
GROUP BY c.category, g.channel
"""


def run_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default parameterized report (gift coins by category and channel)."""
    return run_sql(spark, data_dir, GIFT_CHANNEL_REPORT_SQL,
                   {"since": datetime.datetime(2026, 3, 1)})


# The default report with its parameter written in, for engines without
# named parameters.
GIFT_CHANNEL_REPORT_ORACLE_SQL = GIFT_CHANNEL_REPORT_SQL.replace(":since", "TIMESTAMP '2026-03-01'")
