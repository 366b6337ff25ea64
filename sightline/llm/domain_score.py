"""Score documents by how much more they resemble a target collection than the whole corpus.

Two language models of the same order and smoothing share one vocabulary, all
words of the corpus: one is trained on the target documents, the other on all
documents.  A document's score is the mean difference of the two models'
losses (negative log-probabilities) over its words and its end.  A document's
own words are left out of both models when it is scored; they would otherwise
count as known phrases.

The models grow with the corpus, so no machine holds them.  Documents are dealt
into parts of a few MB.  A part sends each of its different n-grams once, with
its counts, to the n-gram's bucket, and gets back what all other parts have of
it.  Keys go in ascending order as differences, which compress well, as do counts.
However common an n-gram is, its bucket receives one entry of it per part.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.documents import keyed
from sightline.sources.tables import read_table

PART_BYTES = 1 << 22
BUCKET_BYTES = 1 << 23
# Characters that are tokens of their own: runs of punctuation, and letters of scripts without spaces.
SINGLE = r"[^\pL\pM\pN\s]+|[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
START, END, ALL = (np.uint64(n) for n in (1, 2, 3))
# A context's own counts weigh this much at most, and half of it after this many occurrences.
MOST_WEIGHT = 0.9
HALF_AFTER = 2.0


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words of the texts in a row, and how many each text has."""
    # The last word of a column is sometimes cut wrongly, so one more text stands at the end and is left out again.
    lists = pc.utf8_split_whitespace(pc.replace_substring_regex(
        pa.concat_arrays([texts, pa.array(["end"], texts.type)]), SINGLE, r" \0 "))
    found = lists.flatten()
    full = pc.greater(pc.binary_length(found), 0)
    rows = pc.list_parent_indices(lists).filter(full).to_numpy()
    coded = found.filter(full).dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    n = np.bincount(rows, minlength=len(texts) + 1)[:-1]
    return hashes[coded.indices.to_numpy()][:n.sum()], n


def key_bits(size: int) -> int:
    """Bits of an n-gram's key in a corpus of so many bytes: at most one n-gram in about 2,000 shares its key."""
    return min(64, max(40, size.bit_length() + 10))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly and reversibly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def interpolated(count, context, shorter):
    """Probability of a token seen ``count`` times among ``context``, mixed with the one after a shorter context.

    Weights are bounded so that a phrase new to both collections doesn't count
    much for the smaller one.
    """
    weight = MOST_WEIGHT / (context + HALF_AFTER)
    return weight * count + (1 - weight * context) * shorter


class Grams:
    """The n-grams of some texts: ``keys`` has each different one once, in order; key ``ALL`` stands for any word.

    ``one``, ``two`` and ``three`` are the places in ``keys`` of the n-grams that
    end at each position.  Each text has a start mark, then its words and its end mark.
    """

    def __init__(self, texts: pa.Array, key_bits: int = 64):
        hashes, n = words(texts)
        self.n_tokens = n + 1
        ends = np.cumsum(n + 3)
        tokens = np.full(ends[-1], START)
        rows = np.repeat(np.arange(len(n)), n)
        tokens[np.arange(len(hashes)) + 3 * rows + 2] = hashes
        tokens[ends - 1] = END
        one = _mixed(tokens)
        two = _mixed(one[1:] + np.uint64(3) * one[:-1])
        three = _mixed(two[1:] + np.uint64(5) * one[:-2])
        # Two start marks stand before each text, so that its first word has a full context; the first is no position.
        inner = np.ones(len(tokens), dtype=bool)
        inner[ends - n - 3] = False
        scored = inner.copy()
        scored[ends - n - 2] = False
        self.row = np.repeat(np.arange(len(n)), n + 2)
        self.scored = scored[inner]
        sizes = len(self.row), len(self.row), int(scored.sum())
        found = np.concatenate([one[inner], two[inner[1:]], three[scored[2:]]]) >> np.uint64(64 - key_bits)
        self.keys, places = np.unique(np.append(found, ALL), return_inverse=True)
        self.one, self.two, self.three, self.all = np.split(places, np.cumsum(sizes))

    def counts(self, of: np.ndarray) -> np.ndarray:
        """How often each key occurs in the texts for which ``of`` is true."""
        at = of[self.row]
        places = np.concatenate([self.one[at], self.two[at], self.three[at[self.scored]]])
        out = np.bincount(places, minlength=len(self.keys))
        out[self.all] = self.n_tokens[of].sum()
        return out

    def own(self, places: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often the n-gram at each position occurs in that position's text."""
        _, at, n = np.unique(row * len(self.keys) + places, return_inverse=True, return_counts=True)
        return n[at]

    def loss_differences(self, everywhere: np.ndarray, in_target: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Each text's mean difference, from the counts of all keys in both collections; ``target`` texts are in both."""
        now = np.flatnonzero(self.scored)
        before, row = now - 1, self.row[now]
        own = [self.own(self.one, self.row), self.own(self.two, self.row), self.own(self.three, row)]
        frequency = everywhere[self.one[now]] / everywhere[self.all]
        logs = []
        for counts, included in ((everywhere, np.ones(len(target))), (in_target, target.astype(float))):
            one, two = (counts[p] - n * included[self.row] for p, n in ((self.one, own[0]), (self.two, own[1])))
            three = counts[self.three] - own[2] * included[row]
            total = (counts[self.all] - self.n_tokens * included)[row]
            p = interpolated(two[now], one[before], interpolated(one[now], total, frequency))
            logs.append(np.log(interpolated(three, two[before], p)))
        return np.bincount(row, weights=logs[0] - logs[1], minlength=len(target)) / self.n_tokens


def _documents(part: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a part, and which of them are in the target collection."""
    marks = part["mark"]
    docs = part.filter(pc.invert(marks)).combine_chunks()
    ids = part.filter(marks)["doc"].combine_chunks()
    return docs, pc.is_in(docs["doc"], value_set=ids, skip_nulls=True).to_numpy()


def _texts(docs: pa.Table) -> pa.Array:
    return pa.concat_arrays(docs["text"].cast(pa.large_string()).chunks)


def _steps(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Differences between ascending keys; at the given places, the keys themselves."""
    steps = np.diff(keys, prepend=np.uint64(0))
    steps[starts] = keys[starts]
    return steps


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed as all their lowest bytes, then all their second ones, and so on."""
    # Runs and frequent bytes are all there is to find.
    packer = zlib.compressobj(level=1, strategy=zlib.Z_RLE)
    return packer.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()) + packer.flush()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _others(bucket: pa.Table) -> pa.Table:
    """For each part that sent n-grams to a bucket, how often all other parts have them."""
    sent = [np.cumsum(_unpacked(k)) for k in bucket["keys"].to_pylist()]
    ends = np.cumsum([len(k) for k in sent])[:-1]
    found, places = np.unique(np.concatenate(sent), return_inverse=True)
    out = {"part": bucket["part"], "bucket": bucket["bucket"]}
    for name in ("n", "n_target"):
        own = np.concatenate([_unpacked(n) for n in bucket[name].to_pylist()])
        others = np.bincount(places, weights=own, minlength=len(found))[places] - own
        out[name] = pa.array([_packed(x) for x in np.split(others, ends)], pa.binary())
    return pa.table(out)


def score_documents(docs: DataFrame, target: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``rest`` (the other input columns), n_tokens and loss_difference for every input row.

    ``docs`` is the whole corpus, and the documents whose ids are in ``target``
    are the target collection.  Negative values mean closer to the target.  A
    null or empty text has one token, the end mark.
    """
    size = docs.agg(F.sum(F.octet_length(f"`{text_column}`"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    bits, width = int(size // BUCKET_BYTES).bit_length(), key_bits(size)
    rows = keyed(docs, id_column, text_column, keep_all=True)
    kind = rows.schema["rest"].dataType
    marks = target.select(F.col(f"`{id_column}`").alias("doc")).filter("doc is not null").distinct()
    # Rows without an id are spread by their text.
    part = F.pmod(F.when(F.col("doc").isNull(), F.col("row")).otherwise(F.xxhash64("doc")), F.lit(parts)).alias("part")
    dealt = rows.select(part, "doc", "text", "rest", F.lit(False).alias("mark")).unionByName(
        marks.withColumn("row", F.lit(0)).select(part, "doc", F.lit(None).cast("string").alias("text"),
                                                 F.lit(None).cast(kind).alias("rest"), F.lit(True).alias("mark")))

    def sent(part: pa.Table) -> pa.Table:
        docs, in_target = _documents(part)
        columns = [[], [], [], [], []]
        if len(docs):
            grams = Grams(_texts(docs), width)
            buckets = grams.keys >> np.uint64(width - bits) if bits else np.zeros(len(grams.keys), dtype=np.uint64)
            found, starts = np.unique(buckets, return_index=True)
            columns = [[part["part"][0].as_py()] * len(found), found.astype(np.int64)] + [
                [_packed(x) for x in np.split(values, starts[1:])]
                for values in (_steps(grams.keys, starts), grams.counts(np.ones(len(docs), dtype=bool)),
                               grams.counts(in_target))]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["part", "bucket", "keys", "n", "n_target"])

    def scored(part: pa.Table, others: pa.Table) -> pa.Table:
        docs, in_target = _documents(part)
        n_tokens, means = [], []
        if len(docs):
            grams = Grams(_texts(docs), width)
            others = others.sort_by("bucket")
            counts = [grams.counts(of) + np.concatenate([_unpacked(n) for n in others[c].to_pylist()]).astype(float)
                      for c, of in (("n", np.ones(len(docs), dtype=bool)), ("n_target", in_target))]
            n_tokens, means = grams.n_tokens, grams.loss_differences(*counts, in_target)
        return pa.table({"rest": docs["rest"], "n_tokens": pa.array(n_tokens, pa.int64()),
                         "loss_difference": pa.array(means, pa.float64())})

    others = (dealt.groupBy("part").applyInArrow(sent, "part long, bucket long, keys binary, n binary, n_target binary")
              .groupBy("bucket").applyInArrow(_others, "part long, bucket long, n binary, n_target binary"))
    return dealt.groupBy("part").cogroup(others.groupBy("part")).applyInArrow(
        scored, rows.select("rest").schema.add("n_tokens", "long").add("loss_difference", "double"))


def good_document_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer each document is to those labelled as good than to the corpus: negative is closer."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").filter("quality = 1")
    return score_documents(docs, good).select("rest.doc_id", "n_tokens", "loss_difference")
