"""Near-duplicate documents by SimHash fingerprints.

Fingerprints at most ``distance`` bits apart are found by deletion variants:
a fingerprint is cut into so few segments that two linked ones agree in some
segment but for one bit at most.  Each segment is indexed once for each of its
bits, with that bit left out; linked fingerprints then share an index entry.
Entries are grouped by equality and their fingerprints compared in full.

Documents with equal fingerprints are one node throughout, so groups of exact
copies cost nothing, and within an index entry only the links of a spanning
tree are returned, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.components import connected_components
from sightline.llm.documents import byte_texts, keyed
from sightline.llm.line_dedup import LOWER_CASE
from sightline.llm.storage import checkpointed
from sightline.sources.tables import read_table

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Shingles whose bits are counted at once.
COUNTED_AT_ONCE = 1 << 16
# Entries with up to this many fingerprints are compared together, pair by pair.
SMALL_ENTRY = 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """The 8-byte SimHash of a text: each bit is 1 if it is set in over half of the shingles' hashes.

    Words are separated by ASCII white space and A-Z count as a-z.  A text with
    fewer words than a shingle is one shingle; one without words has zero bits.
    """
    words = text.translate(LOWER_CASE).split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:len(ends) - size]]).tolist()
    ends = (ends[size - 1:] - 1).tolist()
    digest = xxhash.xxh64_digest
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(starts), COUNTED_AT_ONCE):
        hashes = b"".join([digest(joined[a:b], SEED)
                           for a, b in zip(starts[i:i + COUNTED_AT_ONCE], ends[i:i + COUNTED_AT_ONCE])])
        ones += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * ones > len(starts)).tobytes()


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``rest`` (all input columns but the text) and ``fingerprint`` (bigint) of every row."""
    rows = keyed(docs, id_column, text_column, keep_all=True).select("text", "rest")

    def hashed(batches):
        for batch in batches:
            found = b"".join([fingerprint(t, shingle_words) for t in byte_texts(batch.column("text"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), pa.array(np.frombuffer(found, dtype=">i8").astype(np.int64))],
                ["rest", "fingerprint"])

    return rows.mapInArrow(hashed, rows.select("rest").schema.add("fingerprint", "long"))


def variant_masks(distance: int) -> list[int]:
    """The bits that each index entry looks at: a segment without one of its bits."""
    segments = distance // 2 + 1  # two bits apart in each of them would exceed the distance
    cuts = [BITS * i // segments for i in range(segments + 1)]
    masks = [sum(1 << bit for bit in range(low, high) if bit != left_out)
             for low, high in zip(cuts, cuts[1:]) for left_out in range(low, high)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a negative number it would count the absolute value's bits


def _spanning_links(prints: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the fingerprints of one entry exactly as all their links would."""
    links, left = [], prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = bits_apart(left, one) <= distance
            if near.any():
                found, left = left[near], left[~near]
                links.append((found, np.full_like(found, one)))
                reached.extend(found)
    return links


def entry_links(entries: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints with equal entries; ``entries`` is sorted and non-negative."""
    links = []
    cuts = np.flatnonzero(np.diff(entries, prepend=-1, append=-1))
    sizes = np.repeat(np.diff(cuts), np.diff(cuts))
    small = np.flatnonzero((sizes > 1) & (sizes <= SMALL_ENTRY))
    for step in range(1, SMALL_ENTRY):
        a, b = small[:-step], small[step:]
        near = (entries[a] == entries[b]) & (bits_apart(prints[a], prints[b]) <= distance)
        links.append((prints[a[near]], prints[b[near]]))
    for start, end in zip(cuts[:-1], cuts[1:]):
        if end - start > SMALL_ENTRY:
            links += _spanning_links(prints[start:end], distance)
    return tuple(np.concatenate(side) for side in zip(*links))


def linked_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect distinct ``fingerprint`` values at most ``distance`` bits apart.

    Two values are connected by the returned links exactly if they are by all
    pairs within the distance.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("variant"), F.lit(m).cast("long").alias("mask"))
                      for i, m in enumerate(variant_masks(distance))])
    entries = (prints.select("fingerprint", F.explode(masks).alias("m"))
               .select("fingerprint", F.col("m.variant").alias("variant"),
                       F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("kept"))
               .repartition("variant", "kept").sortWithinPartitions("variant", "kept"))

    def links(batches):
        waiting = None  # rows of the last entry so far, which may go on in the next batch
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("variant", "kept", "fingerprint")])
            rows = rows if waiting is None else np.concatenate([waiting, rows], axis=1)
            if not rows.shape[1]:
                continue
            new = np.any(np.diff(rows[:2], axis=1), axis=0)
            number = np.concatenate([[0], np.cumsum(new)])
            last = int(np.searchsorted(number, number[-1]))
            waiting = rows[:, last:]
            if last:
                yield from _as_batch(entry_links(number[:last], rows[2, :last], distance))
        if waiting is not None:
            yield from _as_batch(entry_links(np.zeros(waiting.shape[1], dtype=np.int64), waiting[2], distance))

    return entries.mapInArrow(links, "a long, b long").distinct()


def _as_batch(links: tuple[np.ndarray, np.ndarray]):
    if len(links[0]):
        yield pa.RecordBatch.from_arrays([pa.array(side) for side in links], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``rest``, ``fingerprint`` (bigint), ``group`` and ``component`` for every input row.

    ``component`` is the smallest id of any document that can be reached over
    fingerprints at most ``distance`` bits apart.  Rows without an id take part;
    a component without any id has a null one; ``group`` tells all apart.  Texts without words (null or
    empty too) have the fingerprint zero and link like any other.
    """
    prints = checkpointed(fingerprints(docs, shingle_words, id_column, text_column))
    classes = prints.groupBy("fingerprint").agg(F.min(f"rest.`{id_column}`").alias("smallest"))
    roots = connected_components(linked_fingerprints(classes.select("fingerprint"), distance))
    classes = classes.join(roots, classes["fingerprint"] == roots["a"], "left").select(
        "fingerprint", "smallest", F.coalesce("b", "fingerprint").alias("root"))
    smallest = classes.groupBy("root").agg(F.min("smallest").alias("component"))
    return prints.join(classes.join(smallest, "root").select("fingerprint", F.col("root").alias("group"), "component"),
                       "fingerprint")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document of its near-duplicate group."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "rest.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
