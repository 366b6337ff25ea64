"""Streaming load of raw watch events into the clean event table.

Two queries read the same source folder.  One appends the distinct rows with a
known action of each batch, with late and skew flags, to a batch-partitioned
table; copies of a row that arrive in different batches, however far apart,
are removed when the table is read.  So no row is too late to be kept, and the
stream holds no state.  The other query writes rows with unknown actions to
quarantine.  A query restarted from its checkpoint neither loses nor doubles
rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sightline.plans.watch import split_watch_events
from sightline.sources.schemas import WATCH_LOGS
from sightline.streaming import state_table


def start_clean_watch_events(spark: SparkSession, source_dir: str, clean_dir: str, quarantine_dir: str,
                             checkpoint_dir: str, max_files_per_trigger: int | None = None,
                             available_now: bool = True):
    """Start the clean and quarantine queries; returns both handles."""
    clean = state_table.start_stream(spark, source_dir, WATCH_LOGS, clean_dir, os.path.join(checkpoint_dir, "clean"),
                                     lambda logs: split_watch_events(logs)[0], max_files_per_trigger, available_now)
    reader = spark.readStream.schema(WATCH_LOGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (split_watch_events(reader.parquet(source_dir))[1].writeStream.format("parquet").outputMode("append")
              .option("path", quarantine_dir)
              .option("checkpointLocation", os.path.join(checkpoint_dir, "quarantine")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return clean, writer.start()


def read_clean_watch_events(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The clean watch events of all batches, each row once."""
    return state_table.read_state(spark, clean_dir).distinct()


def compact_clean_watch_events(spark: SparkSession, clean_dir: str, out_dir: str) -> None:
    """Write the clean events of all batches into a new table as one batch."""
    state_table.compact(spark, clean_dir, out_dir, DataFrame.distinct)
