"""Writers that publish job results as Parquet tables.

Daily and monthly tables are partitioned by their day or month and written
with dynamic partition overwrite: a rerun over some days (for example after
late events for those days arrived) replaces exactly the partitions present
in its result and leaves all others as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.plans import engagement, follows, funding, gifts, kpi, live, recharge, watch
from sightline.sources.sinks import write_replacing_partitions, write_table
from sightline.sources.tables import read_table


def publish_daily_active_viewers(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    result = watch.daily_active_viewers(spark, data_dir)
    write_replacing_partitions(result, out_dir, ["day"])
    return result


def publish_daily_gift_revenue(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    result = gifts.daily_gift_revenue(spark, data_dir)
    write_replacing_partitions(result, out_dir, ["day"])
    return result


def publish_daily_recharge_revenue(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    result = recharge.daily_recharge_revenue(spark, data_dir)
    write_replacing_partitions(result, out_dir, ["day"])
    return result


def publish_streamer_monthly_settlement(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    result = gifts.streamer_monthly_settlement(spark, data_dir)
    write_replacing_partitions(result, out_dir, ["month"])
    return result


def publish_streamer_scorecard_monthly(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    result = engagement.streamer_scorecard_monthly(spark, data_dir)
    write_replacing_partitions(result, out_dir, ["month"])
    return result


def publish_clean_live_sessions(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    result = live.clean_live_sessions(spark, data_dir)
    write_table(result, out_dir)
    return result


def publish_gift_ledger(spark: SparkSession, data_dir: str, out_dir: str, unknown_dir: str) -> DataFrame:
    """Write the ledger and, as a side output, the gift ids missing from the catalog."""
    ledger, unknown = gifts.gift_ledger_of(read_table(spark, data_dir, "gift_sends", declared=True),
                                           read_table(spark, data_dir, "gift_catalog"))
    write_table(ledger, out_dir)
    write_table(unknown, unknown_dir)
    return ledger


def publish_current_recharge_orders(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    result = recharge.current_recharge_orders(spark, data_dir)
    write_table(result, out_dir)
    return result


def publish_watch_views(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    result = watch.watch_views(spark, data_dir)
    write_table(result, out_dir)
    return result


def publish_clean_watch_events(spark: SparkSession, data_dir: str, out_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the clean events and, as a side output, the rows with an unknown action."""
    clean, quarantined = watch.split_watch_events(read_table(spark, data_dir, "watch_logs", declared=True))
    write_table(clean, out_dir)
    write_table(quarantined, quarantine_dir)
    return clean


def publish_current_follow_edges(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    result = follows.current_follow_edges(spark, data_dir)
    write_table(result, out_dir)
    return result


def publish_gift_funding_ledger(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write which orders paid for each gift.

    A refund can change rows of earlier gifts, so the whole table is replaced.
    """
    result = funding.gift_funding_ledger(spark, data_dir)
    write_table(result, out_dir)
    return result


def publish_monthly_payout_run(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write what each streamer is paid; a month that is run again replaces its own rows."""
    result = funding.monthly_payout_run(spark, data_dir)
    write_replacing_partitions(result, out_dir, ["month"])
    return result


def publish_daily_kpi_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    result = kpi.daily_kpi_report(spark, data_dir)
    write_replacing_partitions(result, out_dir, ["day"])
    return result
