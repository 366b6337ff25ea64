"""Align the tokens of two tokenizers over the same texts.

Tokenizer A is a byte-level BPE, tokenizer B a SentencePiece BPE with byte
fallback.  Two tokens are linked where their bytes end together; there the text
is also cut into groups, the smallest stretches that both tokenizers cut out
whole.  A link whose pair of ids is common in the whole corpus is a good guess
at which id of A stands for an id of B.

Texts are aligned in groups of documents.  One NumPy vector holds the places in
both tokenizers of all stretches of a group.  Each step moves all of them by one
token, emits the links and cuts it meets, and drops the stretches that are
finished.

Counts of id pairs may grow too large for one machine.  A group of documents
sends each of its different pairs once, and gets back their counts in the whole
corpus.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from sightline.llm.documents import keyed
from sightline.llm.sentence_pieces import SPACE
from sightline.llm.storage import checkpointed
from sightline.llm.word_tokens import byte_of_symbol
from sightline.sources.tables import read_table

# Characters of the documents of a group.
GROUP_SIZE = 1 << 21
CACHED_PARTS = 300_000
# Stretches begin about so many tokens of A apart.
STRETCH = 128
# Neither tokenizer joins characters over a single space between two others.
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# How the byte-level BPE cuts texts before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTS = ["n_a", "n_b", "n_groups"]


class TokenizerPair:
    """Ids of texts by both tokenizers, of A with a space in front, which B adds itself.

    Texts are cut at single spaces.  Parts repeat a lot, so each worker encodes
    one once and keeps its ids.
    """

    def __init__(self, path_a: str, path_b: str):
        import sentencepiece
        import tiktoken

        with open(path_a, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = byte_of_symbol()
        # Special tokens are left out: their strings in a text are plain text.
        ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in {t["content"] for t in spec["added_tokens"]}}
        merged = [ranks[bytes(symbols[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))]
                  for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("ids of the byte-level BPE are not in the order of its merges")
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.bytes_a = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(name[1:-1], 16)]) if self.b.is_byte(i) else name.replace(SPACE, " ").encode()
                        for i, name in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in names]) for names in (self.bytes_a, self.bytes_b))
        # An id's decimal digits and what follows them: another id of its side, or the other side or group.
        self.names = [b"%d%c" % (i, c) for names, more in ((self.bytes_a, b",|"), (self.bytes_b, b",;"))
                      for i in range(len(names)) for c in more]
        self.forget()

    def forget(self) -> None:
        self.ids_a: dict[str, bytes] = {}
        self.ids_b: dict[str, bytes] = {}
        self.unclear: set[str] = set()  # parts with white space at an end
        self.changed: set[str] = set()  # parts that a tokenizer doesn't give back

    def _encode_parts(self, parts: set[str]) -> None:
        """Put the ids of parts of texts into the cache."""
        new = list(parts.difference(self.ids_a))
        spaced = [" " + part for part in new]
        found = self.b.encode(new, num_threads=1)
        # A gives back all bytes; B may not.
        if b"".join(map(self.bytes_b.__getitem__, chain(*found))) != "".join(spaced).encode():
            self.changed.update(part for part, text, ids in zip(new, spaced, found)
                                if b"".join(map(self.bytes_b.__getitem__, ids)) != text.encode())
        for part, text, ids in zip(new, spaced, found):
            self.ids_a[part] = array("i", self.a.encode_ordinary(text)).tobytes()
            self.ids_b[part] = array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """The 32-bit ids of each text; none if it is empty or its tokens have other bytes."""
        if len(self.ids_a) > CACHED_PARTS:
            self.forget()
        cut = [text.split(" ") if text else [] for text in texts]
        parts = set().union(*cut)
        self.unclear.update(p for p in parts if not p or p[0].isspace() or p[-1].isspace())
        # Beside other white space, it depends on all of it where a space belongs.
        again = [i for i, found in enumerate(cut) if not self.unclear.isdisjoint(found)]
        for i in again:
            cut[i] = SINGLE_SPACE.split(texts[i])
        self._encode_parts(parts.difference(self.unclear).union(*(cut[i] for i in again)))
        return [(b"".join(map(self.ids_a.__getitem__, found)), b"".join(map(self.ids_b.__getitem__, found)))
                if self.changed.isdisjoint(found) else (b"", b"") for found in cut]


@functools.lru_cache(maxsize=2)
def tokenizer_pair(path_a: str, path_b: str) -> TokenizerPair:
    """One pair for each two files and Python worker."""
    return TokenizerPair(path_a, path_b)


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places whose tokens end together, in order of place.

    ``ends_a`` and ``ends_b`` are the byte offsets at which the tokens of a row
    of texts end; both have the same last one.
    """
    # Stretches begin wherever every so many tokens of A happen to end with one of B.
    a = np.arange(STRETCH, len(ends_a), STRETCH)
    b = np.searchsorted(ends_b, ends_a[a - 1])
    shared = ends_b[b] == ends_a[a - 1]
    a, b = np.append(0, a[shared]), np.append(0, b[shared] + 1)
    last = np.append(a[1:], len(ends_a))
    links_a, links_b = [], []
    while len(a):
        going = a < last
        if not going.all():
            a, b, last = a[going], b[going], last[going]
        end_a, end_b = ends_a[a], ends_b[b]
        together = end_a == end_b
        links_a.append(a[together])
        links_b.append(b[together])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
    links_a, links_b = np.concatenate(links_a), np.concatenate(links_b)
    order = np.argsort(links_a)
    return links_a[order], links_b[order]


def align(pair: TokenizerPair, texts: list[str]):
    """For each text the numbers of tokens of A and B and of groups, and the groups' digest; then all links in a row.

    A link has its id of A in the upper 32 bits and its id of B in the lower ones.
    """
    ids = pair.encode(texts)
    a, b = (np.frombuffer(b"".join(text[side] for text in ids), dtype=np.int32) for side in (0, 1))
    n = np.array([[len(text[side]) // 4 for text in ids] for side in (0, 1)], dtype=np.int64)
    bounds = np.cumsum(n, axis=1)
    link_a, link_b = common_ends(np.cumsum(pair.sizes_a[a]), np.cumsum(pair.sizes_b[b]))
    groups = np.searchsorted(link_a, np.append(0, bounds[0]))

    # All ids with what follows them, each group's of A before those of B.
    closes_a, closes_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    closes_a[link_a] = closes_b[link_b] = 1
    out = np.empty(len(a) + len(b), dtype=np.int64)
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    out[np.arange(len(a)) + np.append(0, link_b + 1)[group_a]] = 2 * a + closes_a
    out[np.arange(len(b)) + (link_a + 1)[group_b]] = 2 * (len(pair.bytes_a) + b) + closes_b
    names = list(map(pair.names.__getitem__, out.tolist()))
    cuts = np.append(0, bounds.sum(axis=0)).tolist()
    digests = [hashlib.sha256(b"".join(names[i:j])[:-1]).hexdigest() if i < j else "" for i, j in zip(cuts, cuts[1:])]
    return n[0], n[1], np.diff(groups), digests, (a[link_a].astype(np.int64) << 32) + b[link_b]


def _aligned(rows: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """A row for every document with its links, and one for every group of documents with the counts of its pairs.

    A document's links are places in its group's list of pairs, which is in ascending order.
    """
    def aligned(batches):
        pair = tokenizer_pair(path_a, path_b)
        group = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = batch.column("text").to_pylist()
            sizes = np.cumsum([len(t) for t in texts])
            cuts = [0, *(np.flatnonzero(np.diff(sizes // GROUP_SIZE)) + 1).tolist(), len(texts)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                n_a, n_b, n_groups, digests, links = align(pair, texts[begin:end])
                pairs, places, n = np.unique(links, return_inverse=True, return_counts=True)
                offsets = np.append(0, np.cumsum(n_groups)).tolist()
                places = places.astype("<i4")
                rest = batch.column("rest").slice(begin, end - begin)
                size, header = end - begin, [None]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([group] * (size + 1), pa.int64()),
                    "rest": pa.concat_arrays([rest, pa.nulls(1, rest.type)]),
                    **{c: pa.array(v.tolist() + header, pa.int64()) for c, v in zip(COUNTS, (n_a, n_b, n_groups))},
                    "groups_sha256": pa.array(digests + header, pa.string()),
                    "links": pa.array([places[i:j].tobytes() for i, j in zip(offsets, offsets[1:])] + header,
                                      pa.binary()),
                    "pairs": pa.array([None] * size + [pairs], pa.list_(pa.int64())),
                    "n": pa.array([None] * size + [n], pa.list_(pa.int64()))})
                group += 1

    schema = StructType().add("part", "long").add("rest", rows.schema["rest"].dataType)
    for name, kind in [(c, "long") for c in COUNTS] + [("groups_sha256", "string"), ("links", "binary")]:
        schema = schema.add(name, kind)
    for name in ("pairs", "n"):
        schema = schema.add(name, ArrayType(LongType()))
    return rows.mapInArrow(aligned, schema)


def align_documents(docs: DataFrame, path_a: str, path_b: str, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``rest`` (the other input columns) and how the tokens of A and B line up, for every input row.

    n_a, n_b, n_groups and n_links are numbers of tokens, groups and links;
    n_best counts the links whose pair of ids is the most common one of its id
    of B in all of ``docs``, count_sum adds up how common each link's pair is,
    and groups_sha256 is the digest of the groups' ids.  A null or empty text
    has no tokens, nor has one that a tokenizer doesn't give back byte for
    byte.  Repeated rows stay and count.
    """
    rows = keyed(docs, id_column, text_column, keep_all=True).select("text", "rest")
    aligned = checkpointed(_aligned(rows, path_a, path_b))
    sent = (aligned.filter("pairs is not null").select(F.col("part").alias("sender"), F.explode(F.arrays_zip("pairs", "n")).alias("p"))
            .select("sender", F.col("p.pairs").alias("pair"), F.col("p.n").alias("n")))
    counts = sent.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    best = counts.groupBy("b").agg(F.max("n").alias("most"))
    counts = counts.join(best, "b").select("pair", F.col("n").alias("everywhere"),
                                           (F.col("n") == F.col("most")).alias("best"))
    answers = sent.select("sender", "pair").join(counts, "pair")

    def scored(part: pa.Table, answer: pa.Table) -> pa.Table:
        answer = answer.sort_by("pair")
        everywhere, best = (answer[c].to_numpy().astype(np.int64) for c in ("everywhere", "best"))
        links = [np.frombuffer(p, dtype="<i4") for p in part["links"].to_pylist()]
        return pa.table({"rest": part["rest"], **{c: part[c] for c in COUNTS}, "n_links": part["n_groups"],
                         "n_best": pa.array([int(best[p].sum()) for p in links], pa.int64()),
                         "count_sum": pa.array([int(everywhere[p].sum()) for p in links], pa.int64()),
                         "groups_sha256": part["groups_sha256"]})

    schema = aligned.select("rest", *COUNTS).schema
    for name in ("n_links", "n_best", "count_sum"):
        schema = schema.add(name, "long")
    return (aligned.filter("pairs is null").drop("pairs", "n").groupBy("part")
            .cogroup(answers.groupBy("sender")).applyInArrow(scored, schema.add("groups_sha256", "string")))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How each document's tokens of a byte-level BPE line up with those of a SentencePiece BPE."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                              os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return aligned.select("rest.doc_id", *COUNTS, "n_links", "n_best", "count_sum", "groups_sha256")
