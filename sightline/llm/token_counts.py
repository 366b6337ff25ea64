"""Count the tokens of texts with a finite-state transducer made from a SentencePiece BPE model.

The transducer reads a text character by character.  A state knows how byte
pair encoding cuts the characters that may still become part of a longer piece,
and every transition is annotated with the change of the token count.  Summed
along a text, these changes are its number of tokens; no piece is ever written
out.

States and transitions are compiled when a text first needs them, and kept in a
hash table that NumPy searches.  Texts are cut into chunks, and all chunks of a
batch take their steps together.  A chunk that opens with a new word does the
same from every state.  Any other chunk gets a map from the states in which it
may be entered to the state in which it is left and the tokens counted.  A
parallel prefix scan composes these maps and so finds the state in which each
chunk is really entered.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from sightline.llm.documents import keyed
from sightline.llm.sentence_pieces import SPACE, PieceEncoder, piece_encoder
from sightline.sources.tables import read_table

TOKEN_LIMIT = 4096
CHUNK = 128
# Characters that take their steps together.
COUNTED_AT_ONCE = 1 << 21
# The transducer is compiled anew when it has more states than this.
MOST_STATES = 250_000
SYMBOL_BITS = 21
ROOT = 0
SPREAD = np.uint64(0x9E3779B97F4A7C15)
ANY = -1  # stands for a piece that every other one may follow


class Transitions:
    """A hash table from (state, symbol) to (next state, change of the token count), searched for many keys at once."""

    def __init__(self, bits: int = 16):
        self.bits, self.n = bits, 0
        self.keys = np.full(1 << bits, -1, dtype=np.int64)
        self.values = np.zeros(1 << bits, dtype=np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is, or the free place where it belongs."""
        slots = ((keys.view(np.uint64) * SPREAD) >> np.uint64(64 - self.bits)).view(np.int64)
        found = self.keys[slots]
        open_ = np.flatnonzero(found != keys)
        while len(open_):
            open_ = open_[self.keys[slots[open_]] >= 0]
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            open_ = open_[self.keys[slots[open_]] != keys[open_]]
        return slots

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, and the places of the keys that have none."""
        slots = self._slots(keys)
        return self.values[slots], np.flatnonzero(self.keys[slots] != keys)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add keys that are all new and different."""
        self.n += len(keys)
        if 4 * self.n > len(self.keys):
            old = self.keys >= 0
            keys, values = np.append(self.keys[old], keys), np.append(self.values[old], values)
            self.__init__((4 * len(keys)).bit_length())
            self.n = len(keys)
        while len(keys):
            slots = self._slots(keys)
            self.keys[slots] = keys
            stored = self.keys[slots] == keys  # of keys that want the same place, the last gets it
            self.values[slots[stored]] = values[stored]
            keys, values = keys[~stored], values[~stored]


class TokenCounter:
    """Token counts by a SentencePiece file with a BPE model, byte fallback and no normalisation."""

    def __init__(self, encoder: PieceEncoder):
        self.encoder = encoder
        self.inner = {name[:i] for name in encoder.id_of for i in range(1, len(name))}
        characters = sorted(c for c in encoder.id_of if len(c) == 1 and c != SPACE)
        # Symbols: 0 a space, 1 to 4 an unknown character of so many bytes, then the known characters.
        self.characters = ["", *["\0"] * 4, *characters]
        self.symbols = np.full(0x110000, 4, dtype=np.int64)
        for size, end in ((3, 0x10000), (2, 0x800), (1, 0x80)):
            self.symbols[:end] = size
        self.symbols[[ord(c) for c in characters]] = np.arange(5, 5 + len(characters))
        self.symbols[[ord(" "), ord(SPACE)]] = 0
        self.period = max(len(n) for n in encoder.id_of if set(n) == {SPACE})
        runs = [len(encoder.merge(SPACE * n)[0]) for n in range(3 * self.period + 1)]
        self.run_steps = np.diff(runs).tolist()  # tokens that one more space adds to a run
        if self.run_steps[:self.period] * 3 != self.run_steps:
            raise ValueError("the model cuts long runs of spaces in an unknown way")
        self.compile_anew()

    def compile_anew(self) -> None:
        """Forget all states but the first ones: no context, and runs of 1, 2, ... spaces."""
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.transitions = Transitions()
        self._number("", ((0, ANY, 0),), 0)
        for n in range(1, self.period + 1):
            space = self.encoder.id_of[SPACE]
            self._number(SPACE, ((1, ANY, -self.run_steps[n - 1]), (0, space, 0)), n)

    def _number(self, *state) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def _step(self, state: int, symbol: int) -> tuple[int, int]:
        """Compile one transition.

        A state holds the longest last part of the text that a longer piece may
        continue, and every place in it where such a piece may begin: how many
        characters ago, the piece that ends there when the text is cut off, and
        the token count there relative to that of the whole.
        """
        window, places, spaces = self.states[state]
        if symbol == 0:
            # Runs of spaces are merged after everything else, and repeat themselves after the longest piece.
            return 1 + spaces % self.period, self.run_steps[spaces % self.period]
        if symbol <= 4:
            return ROOT, symbol
        text = window + self.characters[symbol]
        parts = [text[len(window) - ago:] for ago, _, _ in places]
        for part, (ago, last, count) in zip(parts, places):
            piece = self.encoder.id_of.get(part)
            if piece is not None and (ago == 0 or last == ANY or self.encoder.fits(last, piece)):
                break
        change = count + 1
        kept = [(ago + 1, last, count - change) for part, (ago, last, count) in zip(parts, places) if part in self.inner]
        if not kept:
            return ROOT, change
        return self._number(text[len(text) - kept[0][0]:], (*kept, (0, piece, 0)), 0), change

    def _run(self, symbols: np.ndarray, begins: np.ndarray, ends: np.ndarray, states: np.ndarray):
        """Take all chunks from their states to their ends; returns the last states and the tokens counted."""
        order = np.argsort(begins - ends, kind="stable")  # the longest first
        at, sizes, now = begins[order], (ends - begins)[order], states[order]
        tokens = np.zeros(len(order), dtype=np.int64)
        active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")
        for step, n in enumerate(active.tolist()):
            keys = (now[:n] << SYMBOL_BITS) | symbols[at[:n] + step]
            values, missing = self.transitions.find(keys)
            if len(missing):
                new = np.unique(keys[missing])
                steps = [self._step(key >> SYMBOL_BITS, key & ((1 << SYMBOL_BITS) - 1)) for key in new.tolist()]
                self.transitions.add(new, np.array([(change << 32) + state for state, change in steps]))
                values, _ = self.transitions.find(keys)
            now[:n] = values & 0xFFFFFFFF
            tokens[:n] += values >> 32
        back = np.argsort(order)
        return now[back], tokens[back]

    def _chunks(self, symbols: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where chunks begin, and which of them open with a new word or text."""
        spaces = symbols == 0
        words = np.flatnonzero(spaces[1:] & ~spaces[:-1]) + 1
        cuts = np.arange(0, len(symbols), CHUNK)
        following = np.append(words, len(symbols))[np.searchsorted(words, cuts)]
        cuts = np.where(following < cuts + CHUNK, following, cuts)
        begins = np.union1d(cuts, borders)
        begins = begins[begins < len(symbols)]
        return begins, np.isin(begins, words) | np.isin(begins, borders)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), dtype="<u4")
        if not len(code_points):
            return np.zeros(len(texts), dtype=np.int64)
        if len(self.states) > MOST_STATES:
            self.compile_anew()
        symbols = self.symbols[code_points]
        borders = np.cumsum(sizes) - sizes
        begins, opens = self._chunks(symbols, borders)
        ends = np.append(begins[1:], len(symbols))
        filled = np.flatnonzero(sizes)
        text = filled[np.searchsorted(borders[filled], begins, side="right") - 1]
        # A text starts as if after a space, which is the first token of its own.
        starts = begins == borders[text]
        chunk, entered = np.arange(len(begins)), np.where(starts, 1, ROOT)
        left, tokens = self._run(symbols, begins, ends, entered.copy())
        tokens += starts
        # Maps of the chunks that don't open a word: enter them in every state in which the chunk before may be left.
        todo = np.arange(len(chunk))
        while True:
            after = chunk[todo] + 1
            inside = (after < len(begins)) & ~np.append(opens, True)[after]
            wanted = np.unique((after[inside] << 32) + left[todo[inside]])
            wanted = wanted[~np.isin(wanted, (chunk << 32) + entered)]
            if not len(wanted):
                break
            todo = len(chunk) + np.arange(len(wanted))
            more, states = wanted >> 32, wanted & 0xFFFFFFFF
            exits, counted = self._run(symbols, begins[more], ends[more], states.copy())
            chunk, entered = np.append(chunk, more), np.append(entered, states)
            left, tokens = np.append(left, exits), np.append(tokens, counted)
        real = _reached(chunk, entered, left, opens)
        return np.bincount(text[chunk[real]], weights=tokens[real], minlength=len(texts)).astype(np.int64)


def _reached(chunk: np.ndarray, entered: np.ndarray, left: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Which entries (chunk, state entered) of the chunks' maps really happen.

    Composes the maps of 1, 2, 4, ... chunks in a row.
    """
    reached = opens[chunk]
    if reached.all():
        return reached
    keys = (chunk << 32) + entered
    order = np.argsort(keys)
    wanted = ((chunk + 1) << 32) + left
    place = np.minimum(np.searchsorted(keys[order], wanted), len(keys) - 1)
    follows = order[place]
    end = len(keys)  # no chunk follows that depends on this one
    jump = np.append(np.where((keys[follows] == wanted) & ~opens[chunk[follows]], follows, end), end)
    reached = np.append(reached, True)
    while (jump != end).any():
        reached[jump[reached]] = True
        jump = jump[jump]
    return reached[:-1]


@functools.lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """One transducer for each file and Python worker."""
    return TokenCounter(piece_encoder(path))


def count_tokens(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``rest`` (the other input columns), n_bytes and n_tokens for every input row.

    Counts are those of the sentencepiece library, without marks for begin and
    end.  A null or empty text has none.  Repeated rows stay.
    """
    rows = keyed(docs, id_column, text_column, keep_all=True).select("text", "rest")

    def counted(batches):
        counter = token_counter(model_path)
        for batch in batches:
            sizes = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64)
            group = (np.cumsum(sizes) - sizes) // COUNTED_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
            for begin, end in zip(cuts, cuts[1:]):
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays(
                    [part.column("rest"), pa.array(sizes[begin:end]), pa.array(counter.count(part.column("text")))],
                    ["rest", "n_bytes", "n_tokens"])

    return rows.mapInArrow(counted, rows.select("rest").schema.add("n_bytes", "long").add("n_tokens", "long"))


def document_token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for a context of ``limit`` tokens."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return counts.selectExpr("rest.doc_id", "n_bytes", "n_tokens", f"n_tokens > {int(limit)} AS over_limit")
