"""Writers for result tables.

``write_replacing_partitions`` relies on dynamic partition overwrite: a rerun
over some days (or months) replaces exactly those partitions and leaves the
others alone, so reprocessing late data is idempotent.

Partitioned writes first rebalance the rows by the partition columns: with
adaptive execution on, Spark clusters each partition value into few files,
splits a value whose rows exceed the advisory partition size over several
tasks and merges small ones, so one large day is never written by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_replacing_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; others stay as they are."""
    (df.hint("rebalance", *partition_by)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))
