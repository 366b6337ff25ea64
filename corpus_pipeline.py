"""Prepare a documents table for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All stages
but the last return the columns of the documents table, whatever else it has.

Null texts become empty ones.  Rows without an id and repeated rows are
documents like any other, until near-copy removal keeps one of each group.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import line_dedup, packing, repeated_text, simhash, toxicity
from sightline.llm.documents import with_text
from sightline.llm.storage import shared_folder
from sightline.sources.tables import read_table


def _changed(result: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` with a new text and its length."""
    out = with_text(result, docs, text)
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else out


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones among them, doesn't reject."""
    model = toxicity.fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    kept = toxicity.score_documents(docs, model).filter("score < 0.5")
    return with_text(kept, docs, F.col("text"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that stay in another document."""
    return _changed(line_dedup.drop_shared_lines(docs), docs, F.col("kept_text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    rows = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    grouped = simhash.near_duplicates(rows.select("id", "hash", "document.doc_id", "document.text"))
    first = grouped.groupBy("group").agg(
        F.min(F.struct(F.col("rest.doc_id").isNull(), "rest.id", "rest.hash")).alias("first"))
    kept = rows.join(first.select("first.id", "first.hash"), ["id", "hash"]).dropDuplicates(["id", "hash"])
    return kept.select("document.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that occur again; what is left of a cut character is marked."""
    return _changed(repeated_text.remove_repeated(docs), docs, F.make_valid_utf8(F.col("kept").cast("string")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``.

    The result of every stage stays in a new folder below the shared one, to be
    looked at or deleted by whoever runs this.
    """
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
