"""Token ids of whole texts under a word-level BPE vocabulary file.

Such a vocabulary never joins characters across white space, so a text's ids
are those of its space-separated chunks in a row.  Chunks repeat a lot: each
worker encodes a chunk once and keeps its ids.  Chunks of Latin letters go
through a byte-rank encoder built from the same file, which returns the same
ids several times faster; all others go through the tokenizers library.
"""

from __future__ import annotations

import array
import functools
import json
import os

import numpy as np

END_OF_WORD = "</w>"
# Stands for the end of a word; it never occurs in UTF-8.
END_BYTE = b"\xff"
LAST_LATIN = "ɏ"
CACHED_CHUNKS = 1_000_000


def byte_of_symbol() -> dict[str, int]:
    """Byte-level BPE files write printable bytes as themselves, others as characters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Ids of texts by a tokenizers file whose model is a word-level BPE; special tokens are not added."""

    def __init__(self, path: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = tuple(t["content"][:2] for t in spec["added_tokens"])
        symbols = byte_of_symbol()
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in {t["content"] for t in spec["added_tokens"]}:
                body = token.removesuffix(END_OF_WORD)
                ranks[bytes(symbols[c] for c in body) + END_BYTE * (body != token)] = i
        ranks.setdefault(END_BYTE, 1 + max(ranks.values()))
        self.encode_word = tiktoken.Encoding(
            "words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.cache: dict[str, bytes] = {}

    def _encode_chunk(self, chunk: str) -> bytes:
        if chunk and (max(chunk) > LAST_LATIN or any(s in chunk for s in self.special)):
            ids = self.library.encode(chunk, add_special_tokens=False).ids
        else:
            ids = [i for word in self.words.findall(chunk.lower()) for i in self.encode_word(word.encode() + END_BYTE)]
        return array.array("I", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers."""
        chunks = text.replace("\n", " ").split(" ")
        cache = self.cache
        if len(cache) > CACHED_CHUNKS:
            cache.clear()
        for chunk in set(chunks).difference(cache):
            cache[chunk] = self._encode_chunk(chunk)
        return np.frombuffer(b"".join(map(cache.__getitem__, chunks)), dtype="<u4")


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each file and Python worker."""
    return WordTokenizer(path)
