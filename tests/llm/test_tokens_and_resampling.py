"""Token counts, aligned tokens and importance resampling against the tokenizers' libraries and plain loops."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sightline.llm import resampling, token_alignment, token_counts
from sightline.llm.word_tokens import byte_of_symbol

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES, BYTES = os.path.join(FOLDER, "piece_bpe_32k.model"), os.path.join(FOLDER, "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, part string, n_tokens string, score string"


def texts():
    """Made-up texts: plain words, runs of white space, long words, other scripts, marks of the tokenizers, odd rows."""
    rng = random.Random(9)
    words = ["the", "stream", "Größe", "élève", "it's", "2026", "coins,", "\n", "\t", "", "你好世界", "🙂", "▁", "\x00x", "<s>",
             "<|endoftext|>", "aaaaaaaaaaaa", "=" * 40]
    rows = [" ".join(rng.choices(words[:7], k=rng.randint(1, 60))) for _ in range(40)]
    rows += [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    rows += [" " * n + "end" + " " * n for n in (1, 2, 15, 16, 17, 31, 40)]
    rows += ["a" * 5000, "ab" * 3000, "你好" * 1000, "the coins " * 3000, "", " ", "x", None, rows[0], rows[0]]
    return list(enumerate(rows)) + [(3, rows[3]), (None, rows[5])]


ROWS = texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(model_file=PIECES)


def found(df, *columns):
    return Counter(tuple(r) for r in df.select("rest.doc_id", "rest.part", *columns).collect())


def test_token_counts_are_those_of_the_library(docs, none, model):
    expected = Counter((i, "a", len((t or "").encode()), len(model.encode(t or ""))) for i, t in ROWS)
    assert found(token_counts.count_tokens(docs, PIECES), "n_bytes", "n_tokens") == expected
    assert token_counts.count_tokens(none, PIECES).count() == 0


def test_chunks_are_joined_where_no_word_begins(model, monkeypatch):
    """Tiny chunks cut most words, so that most of them depend on the state in which they are entered."""
    monkeypatch.setattr(token_counts, "CHUNK", 3)
    counter = token_counts.TokenCounter(token_counts.piece_encoder(PIECES))
    plain = [t or "" for _, t in ROWS]
    assert counter.count(pa.array(plain)).tolist() == [len(ids) for ids in model.encode(plain)]
    monkeypatch.setattr(token_counts, "MOST_STATES", 10)  # the transducer is then compiled anew each time
    assert counter.count(pa.array(plain[:20])).tolist() == [len(ids) for ids in model.encode(plain[:20])]


def plain_alignment(text, a, b, symbols):
    """Ids of both tokenizers and their groups, by walking over byte offsets."""
    if not text:
        return [], [], []
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    names_a = [bytes(symbols[c] for c in a.id_to_token(i)) for i in ids_a]
    names_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in ids_b]
    if not b"".join(names_a) == b"".join(names_b) == (" " + text).encode():
        return [], [], []
    ends_a, ends_b = (np.cumsum([len(n) for n in names]).tolist() for names in (names_a, names_b))
    groups, at_a, at_b = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        next_a, next_b = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((ids_a[at_a:next_a], ids_b[at_b:next_b]))
        at_a, at_b = next_a, next_b
    return ids_a, ids_b, groups


def test_alignment_matches_a_walk_over_offsets(docs, none, model):
    a = Tokenizer.from_file(BYTES)
    a.encode_special_tokens = True
    aligned = [(i, *plain_alignment(t, a, model, byte_of_symbol())) for i, t in ROWS]
    links = Counter((group[0][-1], group[1][-1]) for *_, groups in aligned for group in groups)
    most = Counter()
    for (_, id_b), n in links.items():
        most[id_b] = max(most[id_b], n)
    expected = Counter()
    for i, ids_a, ids_b, groups in aligned:
        own = [(g[0][-1], g[1][-1]) for g in groups]
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        expected[i, "a", len(ids_a), len(ids_b), len(groups), len(own), sum(links[p] == most[p[1]] for p in own),
                 sum(links[p] for p in own), hashlib.sha256(text.encode()).hexdigest() if groups else ""] += 1
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert found(token_alignment.align_documents(docs, BYTES, PIECES), *columns) == expected
    assert token_alignment.align_documents(none, BYTES, PIECES).count() == 0


def test_resampling_matches_a_plain_loop(spark, docs, none):
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        return len(words), [zlib.crc32(f.encode()) % 50 for f in words + [" ".join(p) for p in zip(words, words[1:])]]

    target = [("The coins it's 2026",), (None,), ("the coins, the stream",)]
    corpus, wanted = Counter(), Counter()
    for _, text in ROWS:
        corpus.update(features(text)[1])
    for text, in target:
        wanted.update(features(text)[1])
    s, t = sum(corpus.values()) + 50, sum(wanted.values()) + 50
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(50)]
    rows = []
    for i, text in ROWS:
        n, buckets = features(text)
        weight = sum(gains[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, "a", len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2 ** 32))), n])
    enough = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    drawn = len(enough) * 25 // 100
    expected = Counter((*r[:5], rank if rank <= drawn else None) for rank, r in enumerate(enough, 1))
    expected += Counter((*r[:5], None) for r in rows if r[5] < 20)
    like = spark.createDataFrame(target, "text string")
    got = resampling.resample(docs, like, buckets=50)
    assert found(got, "n_features", "weight", "score", "rank") == expected
    assert resampling.resample(none, like).count() == 0
    assert resampling.resample(docs, none).count() == len(ROWS)
