"""A state table written one batch at a time and merged when read.

Without a transactional table format, a table cannot be updated in place
safely.  Each batch instead writes its own partition ``stream=<id>/batch_id=<id>``
of per-key state rows (dynamic partition overwrite, so writing a batch again
replaces exactly that partition).  Several streams can feed one table: each has
the id that its checkpoint keeps over restarts, so their batch numbers don't clash.  Readers union all partitions and merge
rows of a key with an associative, commutative and idempotent aggregation,
so the merged result does not depend on batch order and a batch applied
twice changes nothing.  With Structured Streaming ``foreachBatch``, a batch
re-run after a failure reuses its batch id, so a restart neither loses nor
doubles rows.

Reads merge every batch written so far, so a long-lived table is compacted
from time to time: ``compact`` writes the merged state of all batches into a
new state table as one batch, under a name that no stream has, and later
batches go on into the new table.  The old table is left in place for the
caller to retire once no reader uses it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STREAM_COLUMN = "stream"
BATCH_COLUMN = "batch_id"
# Stream of the batches that a caller numbers.
BY_CALLER = "by-caller"
COMPACTED = "compacted"


def write_batch(state: DataFrame, table_dir: str, batch_id: int, stream: str = BY_CALLER) -> None:
    """Write (or replace) the state rows of one batch of a stream."""
    (state.withColumn(STREAM_COLUMN, F.lit(stream)).withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd")
     .partitionBy(STREAM_COLUMN, BATCH_COLUMN)
     .parquet(table_dir))


def read_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """All state rows of all batches (merge them with the table's merge function)."""
    return spark.read.parquet(table_dir).drop(STREAM_COLUMN, BATCH_COLUMN)


def compact(spark: SparkSession, table_dir: str, out_dir: str,
            merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write the merged state of every batch of ``table_dir`` into the new
    state table ``out_dir`` as one snapshot batch.

    ``merge`` must return state rows of the same shape as its input (all
    merge functions here do), so the snapshot merges with later batches
    exactly as the batches it replaces would.

    Only batches present at the start are copied.  Stop the streams that write
    to ``table_dir`` first, and start them again with ``out_dir`` as their table
    and the same checkpoint.
    """
    write_batch(merge(read_state(spark, table_dir)), out_dir, 0, COMPACTED)


def batch_writer(table_dir: str, fold: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function that folds each micro-batch and writes it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not stream:
            raise RuntimeError("a batch of a stream has no query id")
        write_batch(fold(batch), table_dir, batch_id, stream)
    return write


def start_stream(spark: SparkSession, source_dir: str, schema, table_dir: str, checkpoint_dir: str,
                 fold: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None = None,
                 available_now: bool = True):
    """Stream new files of ``source_dir`` into the state table; returns the query."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream
              .foreachBatch(batch_writer(table_dir, fold))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
