"""Pack tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and a rest.  All
planning is done on the histogram of piece lengths, which has one count for
each length up to the sequence length however many documents there are:

1. enumerate shallow combinations (copies of one or two lengths) that fill a
   sequence exactly;
2. find how often to repeat each by non-negative least squares against the
   histogram, and round to whole sequences that the histogram can supply;
3. pack the remaining lengths greedily, longest first.

The plan says which pieces of a length, by number, lie in which sequences.
Pieces are numbered within their length in parallel.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.documents import keyed
from sightline.llm.storage import checkpointed
from sightline.llm.word_tokens import word_tokenizer
from sightline.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
# Most pieces in an enumerated combination.
MOST_PIECES = 12
SOLVER_ROUNDS = 200
# Pieces of one length are numbered in so many parts at once.
PARTS = 64

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, window: int = SEQUENCE_TOKENS,
                     end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Pieces of at most ``window`` tokens of every document, each with a checksum of its ids.

    A null or empty text has one token, the end of the document.
    """
    def pieces(batches):
        tokenizer = word_tokenizer(tokenizer_path)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                ids = np.concatenate([tokenizer.encode(text), end])
                rows += [(doc, i, min(window, len(ids) - i), zlib.crc32(ids[i:i + window].tobytes()), len(ids))
                         for i in range(0, len(ids), window)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else
                                             [pa.array([], pa.int64())] * 5,
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return keyed(docs).select("doc", "text").mapInArrow(pieces, PIECES)


def combinations(histogram: np.ndarray, most_pieces: int = MOST_PIECES) -> np.ndarray:
    """Rows (a, m, b, n): m pieces of length a and n shorter ones of length b fill a sequence exactly."""
    window = len(histogram) - 1
    found = []
    lengths = np.flatnonzero(histogram)
    for m in range(1, most_pieces + 1):
        a = lengths[(lengths * m <= window) & (histogram[lengths] >= m)]
        rest = window - a * m
        full = a[rest == 0]
        found.append(np.stack([full, np.full_like(full, m), full * 0, full * 0], axis=1))
        for n in range(1, most_pieces - m + 1):
            b = rest // n
            fits = (rest > 0) & (b * n == rest) & (b < a)
            fits[fits] = histogram[b[fits]] >= n
            found.append(np.stack([a[fits], np.full(fits.sum(), m), b[fits], np.full(fits.sum(), n)], axis=1))
    return np.concatenate(found).astype(np.int64)


def repeat_counts(histogram: np.ndarray, combos: np.ndarray, rounds: int = SOLVER_ROUNDS) -> np.ndarray:
    """x >= 0 that nearly minimises |A x - histogram|, by multiplicative updates.

    Column j of A has the pieces of each length in combination j.
    """
    a, m, b, n = combos.T
    size = len(histogram)
    supply = m * histogram[a] + n * histogram[b]
    x = np.full(len(combos), histogram.sum() / max(1, (m + n).sum()), dtype=float)
    for _ in range(rounds):
        used = np.bincount(a, m * x, size) + np.bincount(b, n * x, size)
        x *= supply / np.maximum(m * used[a] + n * used[b], 1e-12)
    return x


def pack_histogram(histogram: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns (repeats, [(length, copies), ...]) that use up the histogram exactly.

    ``histogram[length]`` is the number of pieces of that length; the last
    index is the sequence length.
    """
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    window = len(left) - 1
    patterns = []
    combos = combinations(left)
    if len(combos):
        x = repeat_counts(left, combos)
        for j in np.argsort(-x, kind="stable"):
            a, m, b, n = map(int, combos[j])
            repeats = min(int(np.ceil(x[j])), int(left[a]) // m, int(left[b]) // n if n else int(left[a]))
            if repeats > 0:
                left[a] -= repeats * m
                left[b] -= repeats * n
                patterns.append((repeats, [(a, m)] + [(b, n)] * (n > 0)))
    while left.any():
        lengths = np.flatnonzero(left)
        pattern, room, top = [], window, len(lengths)
        while room and top:
            top = int(np.searchsorted(lengths[:top], room, side="right"))
            if top:
                top -= 1
                length = int(lengths[top])
                copies = min(room // length, int(left[length]))
                pattern.append((length, copies))
                room -= copies * length
        repeats = min(int(left[length]) // copies for length, copies in pattern)
        for length, copies in pattern:
            left[length] -= repeats * copies
        patterns.append((repeats, pattern))
    return patterns


def _places(patterns) -> dict[int, np.ndarray]:
    """For each length, rows (first number, copies, first sequence, offset) by ascending first number."""
    numbered: dict[int, int] = {}
    places: dict[int, list] = {}
    sequence = 0
    for repeats, pattern in patterns:
        offset = 0
        for length, copies in pattern:
            first = numbered.get(length, 0)
            places.setdefault(length, []).append((first, copies, sequence, offset))
            numbered[length] = first + repeats * copies
            offset += length * copies
        sequence += repeats
    return {length: np.array(rows, dtype=np.int64) for length, rows in places.items()}


def pack(pieces: DataFrame, window: int = SEQUENCE_TOKENS, parts: int = PARTS) -> DataFrame:
    """``pieces`` with sequence_id and offset.

    Every piece lies whole in one sequence; a sequence is filled from offset 0
    without gaps.  ``pieces`` is read several times, so it should be stored.
    """
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(parts)))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).collect()  # at most window x parts rows
    histogram = np.zeros(window + 1, dtype=np.int64)
    first = np.zeros((window + 1, parts), dtype=np.int64)
    for row in counts:
        histogram[row.length] += row.n
        first[row.length, row.part] = row.n
    first = np.cumsum(first, axis=1) - first
    places = _places(pack_histogram(histogram))
    in_part = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")

    def placed(batches):
        for batch in batches:
            length, part, number = (batch.column(c).to_numpy() for c in ("length", "part", "number"))
            number = number - 1 + first[length, part]
            sequence, offset = np.zeros(len(length), dtype=np.int64), np.zeros(len(length), dtype=np.int64)
            order = np.argsort(length, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
                size = int(length[rows[0]])
                start, copies, begin, at = places[size][
                    np.searchsorted(places[size][:, 0], number[rows], side="right") - 1].T
                sequence[rows] = begin + (number[rows] - start) // copies
                offset[rows] = at + (number[rows] - start) % copies * size
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")),
                 pa.array(sequence), pa.array(offset)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return (pieces.withColumn("number", F.row_number().over(in_part).cast("long"))
            .mapInArrow(placed, PIECES + ", sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, window: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize and pack whole documents; ``docs`` needs doc_id and text, other columns are ignored."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(checkpointed(tokenized_pieces(docs, path, window)), window)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
