"""Remove lines that many documents share.

Lines are exploded, normalised and hashed; documents are counted per hash; the
lines of a hash that enough documents hold go, except in one document; what
stays is put together again by line position.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.documents import attach, byte_texts, keyed
from sightline.sources.tables import read_table

WHITE_SPACE = b" \t\n\x0b\x0c\r"
LOWER_CASE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
KEYS = "doc long, row long, position int, h long, g long, first boolean"


def line_keys(text: bytes) -> list[bytes]:
    """Each line of a UTF-8 text without white space at its ends and with A-Z in lower case."""
    return [line.strip(WHITE_SPACE) for line in text.translate(LOWER_CASE).split(b"\n")]


def _hashed_lines(min_chars: int):
    """One row for each line whose key has ``min_chars`` code points: its position and
    128-bit hash, and whether the hash is new in its document."""
    def hashed(batches):
        for batch in batches:
            docs, rows, positions, hashes, first = [], [], [], [], []
            for doc, row, text in zip(batch.column("doc").to_pylist(), batch.column("row").to_pylist(),
                                      byte_texts(batch.column("text"))):
                seen = set()
                for position, key in enumerate(line_keys(text)):
                    if len(key) >= min_chars and len(key.decode()) >= min_chars:
                        digest = xxhash.xxh3_128_digest(key)
                        docs.append(doc)
                        rows.append(row)
                        positions.append(position)
                        hashes.append(digest)
                        first.append(digest not in seen)
                        seen.add(digest)
            both = np.frombuffer(b"".join(hashes), dtype="<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(rows, pa.int64()), pa.array(positions, pa.int32()),
                 pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(first, pa.bool_())],
                ["doc", "row", "position", "h", "g", "first"])
    return hashed


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``rest`` (the other input columns), kept_text, n_lines and n_dropped for every input row.

    A line whose key has at least ``min_chars`` code points and occurs in at
    least ``min_docs`` documents stays only in the document with the largest
    id.  A null text counts as one empty line.  Every row counts as a document,
    repeated rows too; a null id is smaller than any other.  All lines of all
    documents take part, however common.
    """
    rows = keyed(docs, id_column, text_column, keep_all=True)
    lines = rows.select("doc", "row", "text").mapInArrow(_hashed_lines(min_chars), KEYS)
    shared = (lines.filter("first").groupBy("h", "g").agg(F.count("*").alias("n"), F.max("doc").alias("keeper"))
              .filter(F.col("n") >= min_docs).drop("n"))
    dropped = (lines.drop("first").join(shared, ["h", "g"])
               .filter(~F.col("doc").eqNullSafe(F.col("keeper")))
               .groupBy("doc", "row").agg(F.collect_set("position").alias("dropped")))
    whole = attach(rows.select("doc", "row", "text", "rest"), dropped).select("rest", "text", "dropped")
    schema = whole.select("rest").schema.add("kept_text", "string").add("n_lines", "long").add("n_dropped", "long")
    return whole.mapInArrow(_reassemble, schema)


def _reassemble(batches):
    for batch in batches:
        kept, lines, gone = [], [], []
        for text, dropped in zip(batch.column("text").to_pylist(), batch.column("dropped").to_pylist()):
            parts = text.split("\n")
            without = set(dropped or ())
            lines.append(len(parts))
            gone.append(len(without))
            kept.append("\n".join([p for i, p in enumerate(parts) if i not in without]) if without else text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("rest"), pa.array(kept, pa.string()), pa.array(lines, pa.int64()), pa.array(gone, pa.int64())],
            ["rest", "kept_text", "n_lines", "n_dropped"])


def shared_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as shared, and a digest of the text that stays."""
    return drop_shared_lines(read_table(spark, data_dir, "documents")).select(
        "rest.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
