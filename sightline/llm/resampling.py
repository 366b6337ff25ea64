"""Draw documents that resemble a target collection, by importance resampling over hashed n-grams.

Words and pairs of neighbouring words fall into a fixed number of buckets by
their CRC-32.  A bucket's gain says how much more often the target collection
fills it than the corpus does.  The mean gain of a document's n-grams is its
weight.  Random noise added to the weights (the Gumbel trick) turns the choice
of the highest scores into a draw without replacement in proportion to the
weights' exponentials.

A 256-byte table lower-cases ASCII letters and blanks all ASCII separators, so
that words come out of ``bytes.split``.  The checksum of a word seeds that of
the pair that it begins.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.documents import byte_texts, keyed
from sightline.llm.storage import checkpointed
from sightline.sources.tables import read_table

BUCKETS = 10_000
# Letters in lower case, digits and all bytes of longer characters stay; the rest becomes a space.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
FEATURES_AT_ONCE = 1 << 20
WHOLE = 1 << 32


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def feature_hashes(words: list[bytes], order: int) -> chain:
    """Checksums of all runs of 1 to ``order`` words, joined by single spaces."""
    found = [list(map(crc32, words))]
    following = [b" " + w for w in words]
    for n in range(1, min(order, len(words))):
        found.append(list(map(crc32, following[n:], found[-1])))
    return chain(*found)


def bucket_counts(docs: DataFrame, text_column: str = "text", order: int = 2, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket.

    Every task sends one row for each bucket it has filled.
    """
    def counted(batches):
        total, waiting = np.zeros(buckets, dtype=np.int64), Counter()
        for batch in batches:
            for text in byte_texts(batch.column("text")):
                waiting.update(feature_hashes(words_of(text), order))
                if len(waiting) > FEATURES_AT_ONCE:
                    total += _by_bucket(waiting, buckets)
                    waiting.clear()
        total += _by_bucket(waiting, buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    texts = docs.select(F.col(f"`{text_column}`").alias("text")).filter("text is not null")
    rows = texts.mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, dtype=np.int64)
    for row in rows:
        out[row.bucket] = row.n
    return out


def _by_bucket(hashes: Counter, buckets: int) -> np.ndarray:
    keys = np.fromiter(hashes.keys(), dtype=np.int64, count=len(hashes))
    out = np.zeros(buckets, dtype=np.int64)
    np.add.at(out, keys % buckets, np.fromiter(hashes.values(), dtype=np.int64, count=len(hashes)))
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio between each bucket's shares of both collections, one added to every count."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def noise(seed: int, doc: int | None) -> int:
    """Thousandths of a standard Gumbel value that depends on nothing but the seed and the id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / WHOLE)))


def weigh(docs: DataFrame, gains: np.ndarray, seed: int, order: int = 2, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """``rest`` (the other input columns), doc, n_words, n_features, weight and score for every input row."""
    rows = keyed(docs, id_column, text_column, keep_all=True).select("doc", "text", "rest")
    names = ["n_words", "n_features", "weight", "score"]

    def weighed(batches):
        for batch in batches:
            out = []
            for doc, text in zip(batch.column("doc").to_pylist(), byte_texts(batch.column("text"))):
                words = words_of(text)
                buckets = np.fromiter(feature_hashes(words, order), dtype=np.int64) % len(gains)
                weight = int(gains[buckets].sum()) // len(buckets) if len(buckets) else 0
                out.append((len(words), len(buckets), weight, weight + noise(seed, doc)))
            numbers = np.array(out, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("rest"), *map(pa.array, numbers)],
                                             ["doc", "rest", *names])

    schema = rows.select("doc", "rest").schema
    for name in names:
        schema = schema.add(name, "long")
    return rows.mapInArrow(weighed, schema)


def numbered(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with ``number``, 1, 2, 3, ... in the given order.

    Sorts by ranges and numbers every range by itself.  Only the size of each
    range goes to the driver.
    """
    place = F.monotonically_increasing_id()  # 33 bits within the range, the number of the range above
    placed = checkpointed(rows.orderBy(*order).withColumn("_range", F.shiftright(place, 33))
                          .withColumn("_place", place.bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = sorted(placed.groupBy("_range").count().collect())
    before = np.cumsum([0] + [r["count"] for r in sizes]).tolist()
    starts = placed.sparkSession.createDataFrame(
        [(r["_range"], b) for r, b in zip(sizes, before)], "_range long, _before long")
    return (placed.join(F.broadcast(starts), "_range")
            .withColumn("number", F.col("_before") + F.col("_place") + 1).drop("_range", "_place", "_before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             order: int = 2, buckets: int = BUCKETS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``rest`` (the other input columns), n_features, weight, score and rank for every input row.

    Draws ``percent`` of the documents with at least ``least_words`` words; rank
    counts them from the highest score, ties by id (null last), and is null for
    all others.  A null or empty text has no words and weight 0.  Repeated rows
    stay and are drawn one by one.  ``target`` needs only the text column.
    """
    gains = bucket_gains(bucket_counts(docs, text_column, order, buckets),
                         bucket_counts(target, text_column, order, buckets))
    weighed = checkpointed(weigh(docs, gains, seed, order, id_column, text_column))
    enough = F.col("n_words") >= least_words
    ranked = numbered(weighed.filter(enough), F.desc("score"), F.asc_nulls_last("doc"))
    drawn = weighed.filter(enough).count() * percent // 100
    columns = ["rest", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("number") <= drawn, F.col("number")).alias("rank")).unionByName(
        weighed.filter(~enough).select(*columns, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark's texts."""
    return resample(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                    read_table(spark, data_dir, "benchmark")).select(
        "rest.doc_id", "n_features", "weight", "score", "rank")
