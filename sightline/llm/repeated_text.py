"""Remove long passages that occur more than once in a corpus, by suffix arrays.

A suffix array over all documents fits no machine, so text is first dealt out
such that equal passages meet.  Every substring of the length in question has
an anchor: of the shorter substrings in it, the one with the smallest hash.
Equal substrings have equal anchors, so only text around anchors that occur
again can repeat, and it is enough to sort the suffixes around each anchor
together.  Contexts that are equal as a whole are sorted once, with a count of
their places.  An anchor with very many different contexts (a line that
millions of documents share) would still be too much for one task; its
substrings are matched by their hashes instead.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.documents import attach, byte_texts, keyed
from sightline.llm.storage import checkpointed
from sightline.llm.suffix_sort import repeated_starts
from sightline.sources.tables import read_table

PASSAGE_BYTES = 200
# An anchor with more different contexts than this is dealt out by substring.
MOST_CONTEXTS = 2000
# Bytes that are hashed, and sorted, together.
HASHED_AT_ONCE = 1 << 20
SORTED_AT_ONCE = 1 << 21
LONGEST_PART = 1 << 22

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POSITION = np.uint64((1 << 24) - 1)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two hashed pieces in a row."""
    out = a >> np.uint64(29)
    out ^= a
    out *= _MIX
    out += b
    return out


class Contexts:
    """Anchors of a buffer of bytes and the range of substrings each stands for.

    ``low`` and ``count`` give the first substring's start and their number,
    ``anchor`` the anchor's hash.
    """

    def __init__(self, data: np.ndarray, valid: np.ndarray, length: int):
        """``valid`` marks positions where a substring of ``length`` bytes starts within one document."""
        self.length = length
        size, width = 1, 1 << (max(1, length // 3).bit_length() - 1)
        hashes = _BYTE_CODES[data]
        while 2 * size <= length:
            if size == width:
                anchors = hashes
            hashes = _joined(hashes[:-size], hashes[size:])
            size *= 2
        if size == width:
            anchors = hashes
        self.hashes, self.size = hashes, size
        smallest = (anchors & ~_POSITION) | np.arange(len(anchors), dtype=np.uint64)
        reach, span = length - width + 1, 1
        while 2 * span <= reach:
            smallest = np.minimum(smallest[:-span], smallest[span:])
            span *= 2
        if span < reach:
            smallest = np.minimum(smallest[:span - reach], smallest[reach - span:])
        at = (smallest & _POSITION).astype(np.int64)
        valid = valid[:len(at)]
        new = np.concatenate([[True], (at[1:] != at[:-1]) | ~valid[:-1]]) & valid
        self.low = np.flatnonzero(new)
        self.count = np.add.reduceat(valid, self.low, dtype=np.int64) if len(self.low) else self.low
        self.anchor = anchors[at[self.low]].view(np.int64)

    def substrings(self, starts: np.ndarray) -> np.ndarray:
        """Hashes of the substrings at ``starts``."""
        return _joined(self.hashes[starts], self.hashes[starts + self.length - self.size])

    def whole(self) -> np.ndarray:
        """Hashes of the contexts: all bytes from the first substring's start to the last one's end."""
        first, last = self.substrings(self.low), self.substrings(self.low + self.count - 1)
        return _joined(_joined(first, last), self.count.astype(np.uint64)).view(np.int64)


def _parts(texts: list[bytes], length: int):
    """Groups of (text number, offset, bytes): long texts overlap so that each substring is in one part."""
    group, size = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, LONGEST_PART):
            part = text[offset:offset + LONGEST_PART + length - 1]
            group.append((number, offset, part))
            size += len(part)
            if size >= HASHED_AT_ONCE:
                yield group
                group, size = [], 0
    if group:
        yield group


def _contexts_of(length: int):
    def contexts(batches):
        for batch in batches:
            docs, rows = batch.column("doc"), batch.column("row")
            for group in _parts(byte_texts(batch.column("text")), length):
                sizes = np.array([len(part) for _, _, part in group])
                begin = np.cumsum(sizes) - sizes
                data = np.frombuffer(b"".join(part for _, _, part in group), dtype=np.uint8)
                owner = np.repeat(np.arange(len(group)), sizes)
                valid = np.arange(len(data)) <= (begin + sizes - length)[owner]
                found = Contexts(data, valid, length)
                part = owner[found.low]
                number = pa.array(np.array([n for n, _, _ in group])[part])
                start = found.low - begin[part] + np.array([o for _, o, _ in group])[part]
                yield pa.RecordBatch.from_arrays(
                    [docs.take(number), rows.take(number), pa.array(start), pa.array(found.count.astype(np.int32)),
                     pa.array(found.anchor), pa.array(found.whole())],
                    ["doc", "row", "start", "n", "anchor", "context"])
    return contexts


def repeated_ranges(texts: DataFrame, length: int = PASSAGE_BYTES, most_contexts: int = MOST_CONTEXTS) -> DataFrame:
    """Ranges of positions in ``texts`` (doc, row, text) where repeated substrings of ``length`` bytes start.

    ``texts`` may have other columns.  Returns doc, row, start and runs: pairs of numbers in ``runs``
    delimit ranges relative to ``start``.
    """
    found = texts.select("doc", "row", "text").mapInArrow(
        _contexts_of(length), "doc long, row long, start long, n int, anchor long, context long")
    again = found.groupBy("anchor").agg(F.count("*").alias("places")).filter("places > 1").select("anchor")
    found = checkpointed(found.join(again, "anchor"))
    contexts = found.groupBy("anchor", "context").agg(
        F.count("*").alias("places"), F.min(F.struct("doc", "row", "start", "n")).alias("at"))
    contexts = checkpointed(contexts)
    crowded = contexts.groupBy("anchor").agg(F.count("*").alias("contexts")).filter(
        F.col("contexts") > most_contexts).select("anchor", F.lit(True).alias("crowded"))
    asked = (contexts.join(crowded, "anchor", "left")
             .groupBy("at.doc", "at.row")
             .agg(F.collect_list(F.struct("anchor", "context", "places", "at.start", "at.n", "crowded")).alias("asked")))
    # With all columns, so that Spark shuffles texts once for this join and the caller's.
    asked = attach(texts, asked).filter("asked is not null").drop("doc", "row")
    suffixes = (asked.mapInArrow(_cut_contexts(length), "anchor long, context long, places long, n int, text binary")
                .repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(_sort_contexts(length), "anchor long, context long, runs array<int>"))
    single = asked.filter(F.exists("asked", lambda a: a["crowded"])).mapInArrow(
        _cut_substrings(length), "anchor long, context long, places long, at int, h long, g long")
    twice = single.groupBy("h", "g").agg(F.sum("places").alias("total")).filter("total > 1").select("h", "g")
    single = (single.join(twice, ["h", "g"]).groupBy("anchor", "context")
              .agg(F.flatten(F.collect_list(F.array("at", F.col("at") + 1))).alias("runs")))
    return found.join(suffixes.unionByName(single), ["anchor", "context"]).select("doc", "row", "start", "runs")


def _cut_contexts(length: int):
    """The text of every context but those of crowded anchors."""
    def cut(batches):
        for batch in batches:
            out = [(a["anchor"], a["context"], a["places"], a["n"], text[a["start"]:a["start"] + a["n"] + length - 1])
                   for text, asked in zip(byte_texts(batch.column("text")), batch.column("asked").to_pylist())
                   for a in asked if not a["crowded"]]
            yield _batch(out, ["anchor", "context", "places", "n", "text"],
                         [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()])
    return cut


def _cut_substrings(length: int):
    """A 128-bit hash of every substring around crowded anchors."""
    def cut(batches):
        for batch in batches:
            out = []
            for text, asked in zip(byte_texts(batch.column("text")), batch.column("asked").to_pylist()):
                for a in asked:
                    if a["crowded"]:
                        for i in range(a["n"]):
                            digest = hashlib.blake2b(text[a["start"] + i:a["start"] + i + length], digest_size=16).digest()
                            out.append((a["anchor"], a["context"], a["places"], i,
                                        int.from_bytes(digest[:8], "little", signed=True),
                                        int.from_bytes(digest[8:], "little", signed=True)))
            yield _batch(out, ["anchor", "context", "places", "at", "h", "g"],
                         [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()])
    return cut


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _sort_contexts(length: int):
    """Repeated starts of contexts that come sorted by anchor."""
    def runs_of(rows: pa.Table) -> pa.RecordBatch:
        repeated = repeated_starts(rows["text"].to_pylist(), rows["n"].to_numpy().astype(np.int64),
                                   rows["places"].to_numpy(), length)
        runs = [np.flatnonzero(np.diff(r, prepend=False, append=False)).astype(np.int32) for r in repeated]
        some = pa.array([len(r) > 0 for r in runs])
        return pa.RecordBatch.from_arrays(
            [rows["anchor"].combine_chunks().filter(some), rows["context"].combine_chunks().filter(some),
             pa.array([r for r in runs if len(r)], pa.list_(pa.int32()))], ["anchor", "context", "runs"])

    def sort(batches):
        waiting = None
        for batch in batches:
            waiting = pa.concat_tables([*([waiting] if waiting else []), pa.Table.from_batches([batch])])
            anchors = waiting["anchor"].to_numpy()
            if waiting.nbytes >= SORTED_AT_ONCE and anchors[0] != anchors[-1]:
                whole = int(np.searchsorted(anchors, anchors[-1]))
                yield from (runs_of(part) for part in _pieces(waiting.slice(0, whole)))
                waiting = waiting.slice(whole)
        if waiting is not None and len(waiting):
            yield from (runs_of(part) for part in _pieces(waiting))
    return sort


def _pieces(rows: pa.Table):
    """Tables of about SORTED_AT_ONCE bytes that never part an anchor."""
    anchors = rows["anchor"].to_numpy()
    step = max(1, len(rows) * SORTED_AT_ONCE // max(1, rows.nbytes))
    start = 0
    while start < len(rows):
        last = min(start + step, len(rows)) - 1
        end = int(np.searchsorted(anchors, anchors[last], side="right"))
        yield rows.slice(start, end - start)
        start = end


def remove_repeated(docs: DataFrame, length: int = PASSAGE_BYTES, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Cut out of every text each byte that lies in a repeated substring of ``length`` bytes.

    A substring is repeated if it starts at another place too, in the same
    document or another; it is judged on the texts as given, and all its
    occurrences go.  Returns ``rest`` (the other input columns), ``kept``
    (binary: the bytes that stay), n_bytes, n_removed and n_spans (maximal
    removed runs).  A null text is empty.  Repeated input rows are repeats of
    each other.
    """
    rows = keyed(docs, id_column, text_column, keep_all=True)
    ranges = (repeated_ranges(rows, length).distinct()
              .groupBy("doc", "row").agg(F.collect_list(F.struct("start", "runs")).alias("ranges")))
    whole = attach(rows, ranges).select("rest", "text", "ranges")

    def cut(batches):
        for batch in batches:
            out = []
            for text, found in zip(byte_texts(batch.column("text")), batch.column("ranges").to_pylist()):
                if not found:
                    out.append((text, len(text), 0, 0))
                    continue
                change = np.zeros(len(text) + 1, dtype=np.int64)
                edges = np.array([r["start"] + e for r in found for e in r["runs"]])
                np.add.at(change, edges[::2], 1)
                np.add.at(change, edges[1::2] + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
                out.append((kept, len(text), len(text) - len(kept), int((np.diff(gone, prepend=False) & gone).sum())))
            columns = _batch(out, ["kept", "n_bytes", "n_removed", "n_spans"],
                             [pa.binary(), pa.int64(), pa.int64(), pa.int64()])
            yield pa.RecordBatch.from_arrays([batch.column("rest"), *columns.columns], ["rest", *columns.schema.names])

    schema = (whole.select("rest").schema.add("kept", "binary").add("n_bytes", "long")
              .add("n_removed", "long").add("n_spans", "long"))
    return whole.mapInArrow(cut, schema)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many lay in repeated passages, and a digest of the rest."""
    return remove_repeated(read_table(spark, data_dir, "documents")).select(
        "rest.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
