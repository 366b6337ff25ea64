"""Encode texts with a SentencePiece BPE model by suffix-array matching, and decode them.

The distinct words of a batch are put in a row and their suffixes sorted.  A
binary search finds the range of suffixes that start with a piece, so all
occurrences of all pieces at once.  Occurrences are edges between positions of
a word; taken by end position, each position keeps the one edge by which byte
pair encoding can reach it, and the kept edges from the word's end back to its
start are its pieces.

Pieces never join characters across the start of a word, so a text's ids are
those of its words in a row.
"""

from __future__ import annotations

import array
import functools
import heapq
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from sightline.llm.documents import keyed
from sightline.llm.suffix_sort import SENTINEL, sorted_suffixes
from sightline.sources.tables import read_table

SPACE = "▁"
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")
# Characters of texts that are taken apart and of words that are cut, and bytes of their parts that are indexed, together.
ENCODED_AT_ONCE = 1 << 22
CUT_AT_ONCE = 1 << 19
INDEXED_AT_ONCE = 1 << 17
CACHED_WORDS = 300_000
ROWS_AT_ONCE = 250
UNREACHED = -1


class PieceDecoder:
    """Texts of piece ids."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        self.names = [model.id_to_piece(i) for i in numbers]
        self.special = {i for i in numbers if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.byte_ids = [i for i in numbers if model.is_byte(i)]  # in order of their bytes
        output = [b"" if i in self.special else n.replace(SPACE, " ").encode() for i, n in enumerate(self.names)]
        for byte, i in enumerate(self.byte_ids):
            output[i] = bytes([byte])
        self.output = pa.array(output, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; the mark of the first word's start is no space."""
        offsets = pc.subtract(ids.offsets, ids.offsets[0])  # a slice's values may start later
        pieces = pa.ListArray.from_arrays(offsets, self.output.take(ids.flatten()))
        texts = pc.binary_join(pieces, pa.scalar(b"", pa.binary()))
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that are no UTF-8
            texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
        return pc.replace_substring_regex(texts, r"\A ", "")


class PieceEncoder(PieceDecoder):
    """Ids of texts by a SentencePiece file with a BPE model, byte fallback and no normalisation."""

    def __init__(self, path: str):
        super().__init__(path)
        self.unknown = len(self.names)  # stands for a character that no piece is
        ordinary = [i for i in range(self.unknown) if i not in self.special and not self.model.is_byte(i)]
        self.id_of = {self.names[i]: i for i in ordinary}
        scores = {i: self.model.get_score(i) for i in ordinary}
        self.rank = {i: -scores[i] if len(self.names[i]) > 1 else -1.0 for i in ordinary}  # low ranks merge first
        self.rank[self.unknown] = -1.0
        self.pairs = np.unique([ord(a) << 21 | ord(b) for n in self.id_of for a, b in zip(n, n[1:])])
        self.halves: dict[int, tuple[int, int]] = {}
        seen: dict[float, int] = {}
        odd = set()
        for i in ordinary:
            if len(self.names[i]) > 1:
                merged, last = self.merge(self.names[i])
                if merged == [i]:
                    self.halves[i] = last
                    if max(self.rank[h] for h in last) >= self.rank[i]:
                        odd.add(i)
                if self.rank[i] in seen:
                    odd |= {i, seen[self.rank[i]]}
                seen[self.rank[i]] = i
        self.odd = odd  # pieces whose rank doesn't say when they are merged
        usable = [i for i in ordinary if len(self.names[i]) == 1 or i in self.halves]
        self.usable = np.array(usable)
        shifted = [bytes(b + 1 for b in self.names[i].encode()) for i in usable]
        self.sizes = np.array([len(s) for s in shifted])
        self.depth = int(self.sizes.max())
        self.low = np.array(shifted, dtype=f"S{self.depth}")
        self.high = np.array([s.ljust(self.depth, b"\xff") for s in shifted], dtype=f"S{self.depth}")
        self.odd_usable = np.isin(self.usable, list(odd))
        self.fit: dict[int, bool] = {}
        self.of_words: dict[str, bytes] = {}
        self.of_parts: dict[str, bytes] = {}

    def merge(self, text: str) -> tuple[list[int], tuple[int, int] | None]:
        """Byte pair encoding step by step: the pieces of ``text`` and the two that were merged last."""
        parts: list[int | None] = [self.id_of.get(c, self.unknown) for c in text]
        names: list[str] = list(text)
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                joint = self.id_of.get(names[i] + names[after[i]])
                if joint is not None:
                    heapq.heappush(heap, (self.rank[joint], i, self.names[joint]))

        for i in range(len(text)):
            offer(i)
        last = None
        while heap:
            _, i, name = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= len(parts) or names[i] + names[j] != name:
                continue
            last = parts[i], parts[j]
            parts[i], parts[j], names[i], after[i] = self.id_of[name], None, name, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return [p for p in parts if p is not None], last

    def fits(self, left: int, right: int) -> bool:
        """Whether two pieces can stand side by side: no merge across their border came before theirs.

        Goes back in time: of the two pieces at the border, the one merged last
        is taken apart until both are characters.
        """
        rank, until, by_left = self.rank, float("inf"), True
        while True:
            joint = self.id_of.get(self._name(left) + self._name(right))
            if joint is not None and (rank[joint] < until or rank[joint] == until and not by_left):
                return False
            if rank[left] > rank[right]:
                until, by_left = rank[left], True
                left = self.halves[left][1]
            elif rank[right] >= 0:
                until, by_left = rank[right], False
                right = self.halves[right][0]
            else:
                return True

    def _name(self, piece: int) -> str:
        return self.names[piece] if piece < self.unknown else "\0\0"  # no piece has this in its name

    def _occurrences(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end, piece and oddness of all pieces in all words."""
        text = np.frombuffer(SENTINEL.join(words) + SENTINEL, dtype=np.uint8) + np.uint8(1)
        leads = ((text - np.uint8(1)) & 0xC0) != 0x80
        characters = leads & (text != 0)
        order = sorted_suffixes(text, characters, self.depth)
        padded = np.concatenate([text, np.zeros(self.depth, dtype=np.uint8)])
        windows = np.lib.stride_tricks.sliding_window_view(padded, self.depth)
        suffixes = np.ascontiguousarray(windows[order]).view(f"S{self.depth}").ravel()
        first = np.searchsorted(suffixes, self.low, side="left")
        count = np.searchsorted(suffixes, self.high, side="right") - first
        piece = np.repeat(np.arange(len(count)), count)
        start = order[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        end = start + self.sizes[piece]
        borders = np.flatnonzero(leads)
        next_border = np.append(borders, len(text))[np.searchsorted(borders, np.arange(len(text)), side="right")]
        known = np.zeros(len(text), dtype=bool)
        known[start[end == next_border[start]]] = True
        others = np.flatnonzero(characters & ~known)
        start, end = np.concatenate([start, others]), np.concatenate([end, next_border[others]])
        ids = np.concatenate([self.usable[piece], np.full(len(others), self.unknown)])
        odd = np.concatenate([self.odd_usable[piece], np.zeros(len(others), dtype=bool)])
        return start, end, ids, odd

    def _encode_parts(self, parts: list[str]) -> None:
        """Put the ids of all ``parts`` of words into the cache."""
        texts = [part.encode() for part in parts]
        starts, ends, ids, odd = self._occurrences(texts)
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        # Where the start of a part is a piece, that piece alone leads there.
        leading = np.zeros(begins[-1], dtype=bool)
        leading[begins[:-1]] = True
        whole = leading[starts]
        reached, came = np.full(begins[-1], UNREACHED), np.zeros(begins[-1], dtype=np.int64)
        reached[ends[whole]], came[ends[whole]] = ids[whole], starts[whole]
        others = np.flatnonzero(reached[ends] == UNREACHED)
        # By ascending end, long pieces first: these most often are the right ones.
        others = others[np.argsort(ends[others] * begins[-1] + starts[others])]
        reached, came = reached.tolist(), came.tolist()
        fit, size = self.fit, self.unknown + 1
        for start, end, piece in zip(starts[others].tolist(), ends[others].tolist(), ids[others].tolist()):
            before = reached[start]
            if before == UNREACHED or reached[end] != UNREACHED:
                continue
            pair = before * size + piece
            fitting = fit.get(pair)
            if fitting is None:
                fitting = fit[pair] = self.fits(before, piece)
            if fitting:
                reached[end], came[end] = piece, start
        # Go back from the ends of all parts at once.
        reached, came = np.array(reached), np.array(came)
        taken, at = np.zeros(begins[-1], dtype=bool), begins[1:] - 1
        while len(at):
            taken[at] = True
            at = came[at]
            at = at[~leading[at]]
        taken = np.flatnonzero(taken)
        pieces, cuts = reached[taken], np.searchsorted(taken, begins)
        data, ends = pieces.astype("<i4").tobytes(), (4 * cuts).tolist()
        self.of_parts.update(zip(parts, [data[a:b] for a, b in zip(ends, ends[1:])]))
        stepwise = set((np.searchsorted(begins, starts[odd], side="right") - 1).tolist())
        unknown = set((np.searchsorted(begins, taken[pieces == self.unknown]) - 1).tolist())
        for number in unknown - stepwise:
            self.of_parts[parts[number]] = self._packed(pieces[cuts[number]:cuts[number + 1]].tolist(), parts[number])
        for number in stepwise:
            self.of_parts[parts[number]] = self._packed(self.merge(parts[number])[0], parts[number])

    def _packed(self, pieces: list[int], text: str) -> bytes:
        """The ids of a text's pieces as 32-bit integers, with those of its bytes for unknown characters."""
        out, at = array.array("i"), 0
        for piece in pieces:
            if piece < self.unknown:
                out.append(piece)
                at += len(self.names[piece])
            else:
                out.extend(self.byte_ids[b] for b in text[at].encode())
                at += 1
        return out.tobytes()

    def words(self, text: str) -> list[str]:
        """Cache keys of a text's words: as they are after a single space, otherwise with all their spaces."""
        if not text:
            return []
        if "  " in text or SPACE in text or text[0] == " ":
            found = WORDS.findall(SPACE + text.replace(" ", SPACE))
        else:
            found = text.split(" ")
        return found

    def _cut(self, words: list[str]) -> tuple[list[str], list[int]]:
        """Words cut between all characters that no piece holds side by side: the parts, and each word's first one."""
        marked = [word if word.startswith(SPACE) else SPACE + word for word in words]
        text = "".join(marked)
        codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.int64)
        pairs = codes[:-1] << 21 | codes[1:]
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        starts = np.concatenate([[True], self.pairs[at] != pairs])
        begins = np.cumsum([0, *map(len, marked)])
        starts[begins[:-1]] = True
        cuts = np.flatnonzero(starts)
        first = np.searchsorted(cuts, begins).tolist()
        cuts = cuts.tolist()
        return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])], first

    def _encode_words(self, words: list[str]) -> None:
        """Put the ids of ``words`` into the cache."""
        parts, first = self._cut(words)
        waiting, size = [], 0
        for part in set(parts).difference(self.of_parts):
            waiting.append(part)
            size += len(part) + 3
            if size >= INDEXED_AT_ONCE:
                self._encode_parts(waiting)
                waiting, size = [], 0
        if waiting:
            self._encode_parts(waiting)
        ids = [self.of_parts[part] for part in parts]
        for word, a, b in zip(words, first, first[1:]):
            self.of_words[word] = ids[a] if b == a + 1 else b"".join(ids[a:b])

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text as 32-bit integers."""
        out, group, size = [], [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= ENCODED_AT_ONCE:
                out += self._encode_group(group)
                group, size = [], 0
        return out + self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[np.ndarray]:
        for cache in (self.of_parts, self.fit):
            if len(cache) > CACHED_WORDS:
                cache.clear()
        found = [self.words(t) for t in texts]
        used = set().union(*found)
        if len(self.of_words) > CACHED_WORDS:
            self.of_words = {word: self.of_words[word] for word in used if word in self.of_words}
        waiting, size = [], 0
        for word in used.difference(self.of_words):
            waiting.append(word)
            size += len(word) + 1
            if size >= CUT_AT_ONCE:
                self._encode_words(waiting)
                waiting, size = [], 0
        if waiting:
            self._encode_words(waiting)
        return [np.frombuffer(b"".join(map(self.of_words.__getitem__, words)), dtype="<i4") for words in found]


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each file and Python worker."""
    return PieceEncoder(path)


@functools.lru_cache(maxsize=2)
def piece_decoder(path: str) -> PieceDecoder:
    return PieceDecoder(path)


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, as their words and pieces take many times the room of their texts."""
    for batch in batches:
        for i in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(i, ROWS_AT_ONCE)


def encode_documents(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``rest`` (the other input columns) and ``ids`` (array<int>) for every input row; a null or empty text has none."""
    rows = keyed(docs, id_column, text_column, keep_all=True).select("text", "rest")

    def encoded(batches):
        encoder = piece_encoder(model_path)
        for batch in small_batches(batches):
            ids = encoder.encode(batch.column("text").to_pylist())
            offsets = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
            values = np.concatenate([np.array([], dtype="<i4"), *ids])
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], ["rest", "ids"])

    return rows.mapInArrow(encoded, rows.select("rest").schema.add("ids", ArrayType(IntegerType())))


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (rest, ids) with the decoded ``text``."""
    def decoded(batches):
        decoder = piece_decoder(model_path)
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), batch.column("ids"), decoder.decode(batch.column("ids"))], ["rest", "ids", "text"])

    return encoded.select("rest", "ids").mapInArrow(decoded, encoded.select("rest", "ids").schema.add("text", "string"))


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each document's piece ids, and a digest of the text that they decode to."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(read_table(spark, data_dir, "documents"), path)
    return decode_documents(encoded, path).select(
        "rest.doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("text", 256).alias("decoded_sha256"))
