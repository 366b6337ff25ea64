"""Each operator against a brute-force version or an exact round trip, on made-up rows with odd cases among them."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sightline.llm import (
    domain_score, line_dedup, packing, repeated_text, sentence_pieces, simhash, syncmer_fingerprint, top_search,
    toxicity, web_archives)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, row string, score string"


def texts():
    """Made-up documents: shared lines and passages, copies, repeated rows, nulls, empty and long texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé🙂", k=rng.randint(1, 8))) for _ in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=80))
    line = "  A line that Several documents share\t"
    rows = []
    for number in range(60):
        words = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 6))]
        if number % 7 == 0:
            words.append(passage)
        if number % 3 == 0:
            words.insert(1, line.upper() if number % 2 else line)
        rows.append((number, "\n".join(words)))
    rows += [(60, rows[7][1]), (61, rows[7][1] + " end"), (7, rows[7][1]), (62, None), (63, ""), (64, " \n\n "),
             (65, "a" * 5000), (66, " ".join(vocabulary) * 100), (None, rows[3][1])]
    return rows


ROWS = texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def found(df, *columns):
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


@pytest.mark.parametrize("most_contexts", [2000, 3])
def test_repeated_passages(docs, none, most_contexts, monkeypatch):
    monkeypatch.setattr(repeated_text.repeated_ranges, "__defaults__", (200, most_contexts))
    data = [(t or "").encode() for _, t in ROWS]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    expected = Counter()
    for (doc, _), text in zip(ROWS, data):
        gone = [False] * len(text)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected[doc, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)] += 1
    got = repeated_text.remove_repeated(docs).select("rest.doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert Counter((*r[:4], bytes(r[4])) for r in got.collect()) == expected
    assert repeated_text.remove_repeated(none).count() == 0


def test_shared_lines(docs, none):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    for number, (_, text) in enumerate(ROWS):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(number)
    keeper = {k: max(-1 if ROWS[n][0] is None else ROWS[n][0] for n in ns) for k, ns in holders.items() if len(ns) >= 3}
    expected = Counter()
    for doc, text in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if keeper.get(key(x), doc) == doc]
        expected[doc, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    got = line_dedup.drop_shared_lines(docs).select("rest.doc_id", "kept_text", "n_lines", "n_dropped")
    assert found(got, *got.columns) == expected
    assert line_dedup.drop_shared_lines(none).count() == 0


def test_near_duplicates(docs, none):
    def fingerprint(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        grams = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for _, t in ROWS]
    group = list(range(len(ROWS)))
    for a in range(len(ROWS)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min((ROWS[i][0] for i in range(len(ROWS)) if group[i] == g and ROWS[i][0] is not None), default=None)
                for g in group}
    expected = Counter((doc, p, smallest[g]) for (doc, _), p, g in zip(ROWS, prints, group))
    got = simhash.near_duplicates(docs).select("rest.doc_id", "fingerprint", "component").collect()
    assert Counter((d, f % (1 << 64), c) for d, f, c in got) == expected
    assert simhash.near_duplicates(none).count() == 0


def test_packing(docs, none):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], dtype="<u4") for _, t in ROWS]
    expected = Counter((doc, i, min(512, len(x) - i), zlib.crc32(x[i:i + 512].tobytes()), len(x))
                       for (doc, _), x in zip(ROWS, ids) for i in range(0, len(x), 512))
    got = packing.pack_documents(docs, os.path.join(TOKENIZERS, "word_bpe_49k.json"), 512).collect()
    assert Counter(tuple(r[:5]) for r in got) == expected
    sequences = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 512
    rooms = []  # first fit, longest piece first
    for length in sorted((r.length for r in got), reverse=True):
        place = next((i for i, room in enumerate(rooms) if room >= length), len(rooms))
        rooms[place:place + 1] = [(rooms[place] if place < len(rooms) else 512) - length]
    assert len(sequences) <= len(rooms)
    assert packing.pack_documents(none, os.path.join(TOKENIZERS, "word_bpe_49k.json")).count() == 0


def test_piece_ids_and_round_trip(docs, none):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = sentence_pieces.decode_documents(sentence_pieces.encode_documents(docs, path), path)
    rows = Counter((r.rest.doc_id, tuple(r.ids), r.text) for r in got.collect())
    assert rows == Counter((doc, tuple(library.encode(t or "")), t or "") for doc, t in ROWS)
    odd = ["a  b   ", "   ", "▁▁x ▁", "\0 \0a", "x" * 300 + "  日本語\r\n", "aaaa aaaaa", "<s></s><0x0A>"]
    assert [i.tolist() for i in sentence_pieces.piece_encoder(path).encode(odd)] == library.encode(odd)
    assert sentence_pieces.encode_documents(none, path).count() == 0


def test_pieces_are_decoded_a_few_rows_at_a_time():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [f"row {i} of a made-up table" for i in range(1000)]
    ids = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    batch = pa.RecordBatch.from_arrays([pa.array(ids, pa.list_(pa.int32()))], ["ids"])
    parts = list(sentence_pieces.small_batches([batch]))
    assert max(map(len, parts)) <= 250
    decoder = sentence_pieces.piece_decoder(path)
    assert [t for part in parts for t in decoder.decode(part.column("ids")).to_pylist()] == texts


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.integers(-3, 4, 40).astype(float).tolist()) for i in range(300)]  # few values, so many ties
    vectors += [(300, vectors[1][1]), (301, vectors[1][1]), (7, vectors[7][1]), (302, [0.5]), (303, []), (304, [1e9] * 40)]
    skipped = [(305, None), (306, [float("nan")]), (307, [1.0, None]), (310, [float("inf")] * 40), (None, [1.0] * 40)]
    df = spark.createDataFrame(vectors + skipped, "vec_id long, embedding array<double>")
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors}
    expected = set()
    for query in (i for i in whole if i % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    got = top_search.top_k(df, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert top_search.top_k(df.limit(0), F.lit(True)).count() == 0


def test_loss_difference_tells_the_target_apart(spark, docs, none):
    rows = [(100, "xyzzy plugh " * 30), (101, "plugh xyzzy"), (102, "abcde bcd"), (103, None), (104, "bcd abcde bcd")]
    everything = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    target = spark.createDataFrame([(100,), (None,)], "doc_id long")
    score = {r.rest.doc_id: r.loss_difference for r in domain_score.score_documents(everything, target).collect()}
    assert score[101] < 0 < score[102] and np.isfinite(score[103])
    assert domain_score.score_documents(none, target).count() == 0


def test_phrases_of_the_target_count(spark):
    """Made-up texts of the same letters and words, which differ in the words' order only."""
    good, other = "stone river cloud ember " * 5, "stone cloud river ember " * 5
    rows = [(i, good if i % 2 else other) for i in range(40)]
    target = spark.createDataFrame([(i,) for i in range(1, 20, 2)], "doc_id long")
    scores = domain_score.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), target).collect()
    assert len(scores) == 40 and all((r.loss_difference < 0) == (r.rest.doc_id % 2 == 1) for r in scores)


def brute_loss_differences(rows, target):
    """Each document's score from plain counts of all other documents; also checks that probabilities sum to 1."""
    split = {i: ["<", "<", *(t or "").split(), ">"] for i, t in rows}

    def count(ids):
        out = Counter()
        for i in ids:
            for at in range(1, len(split[i])):
                out.update([tuple(split[i][at:at + 1]), tuple(split[i][at - 1:at + 1])])
                if at > 1:
                    out.update([tuple(split[i][at - 2:at + 1]), ()])
        return out

    whole, scores = count(split), {}
    vocabulary = {k[0] for k in whole if len(k) == 1} - {"<"}
    for i, tokens in split.items():
        models = count(set(split) - {i}), count(set(target) - {i})

        def chance(n, a, b, c):
            p = domain_score.interpolated(n[c,], n[()], whole[c,] / whole[()])
            return domain_score.interpolated(n[a, b, c], n[a, b], domain_score.interpolated(n[b, c], n[b,], p))

        for n in models:
            assert abs(sum(chance(n, *tokens[:2], c) for c in vocabulary) - 1) < 1e-9
        triples = list(zip(tokens, tokens[1:], tokens[2:]))
        scores[i] = sum(np.log(chance(models[0], *t) / chance(models[1], *t)) for t in triples) / len(triples)
    return scores


@pytest.mark.parametrize("size", [1 << 21, 100])
def test_loss_differences_in_any_number_of_parts(spark, size, monkeypatch):
    monkeypatch.setattr(domain_score, "PART_BYTES", size)
    monkeypatch.setattr(domain_score, "BUCKET_BYTES", size)
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=rng.randint(0, 30)))) for i in range(40)] + [(40, None)]
    target = [i for i in range(40) if i % 4 == 0]
    got = domain_score.score_documents(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame([(i,) for i in target], "doc_id long")).collect()
    expected = brute_loss_differences(rows, target)
    assert len(got) == len(rows) and all(abs(r.loss_difference - expected[r.rest.doc_id]) < 1e-9 for r in got)


def brute_segments(scores):
    """Repeatedly take the best segment and go on to both sides of it."""
    best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
               default=(0,))
    if best[0] <= 0:
        return []
    _, _, a, b = best
    return brute_segments(scores[:a]) + [sum(scores[a:b])] + brute_segments(scores[b:])


def test_segments_are_maximal():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.choice([-0.93, 1.03, 0.41, 2.17]) if rng.random() < 0.5 else -0.5 for _ in range(14)]
        got = [s for s, _, _ in toxicity.segments(scores)]
        assert got == pytest.approx(brute_segments(scores))


def test_words_of_unspaced_scripts():
    assert toxicity.words("Ünd 日本語 text2more") == ["ünd", "日", "本", "語", "text", "more"]


def test_toxicity_on_given_documents(spark):
    """Most toxic documents that the model has not seen are found, and nearly no others."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = (toxicity.toxicity_scores(spark, folder).filter("held_out").join(labels, "doc_id")
             .groupBy("toxic", "predicted").count().collect())
    n = Counter({(r.toxic, r.predicted): r["count"] for r in found})
    assert n[1, 1] >= 0.9 * (n[1, 1] + n[1, 0])
    assert n[1, 1] >= 0.9 * (n[1, 1] + n[0, 1])


def test_toxicity_on_held_out_rows(spark, none):
    rng = random.Random(2)
    # Made-up texts; "vile" words stand for insults.
    plain, vile = [f"word{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(100)], ["vilea", "vileb", "vilec"]
    rows = []
    for i in range(400):
        words = rng.choices(plain, k=60)
        if i % 4 == 0:
            words[20:20] = rng.choices(vile, k=6)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_on_labels(data.drop("toxic"), data.drop("text"))
    scored = toxicity.score_documents(data, model).filter(toxicity.held_out("rest.doc_id"))
    assert scored.count() > 40
    assert scored.filter((F.col("score") >= 0.5).cast("int") != F.col("rest.toxic")).count() == 0
    assert toxicity.score_documents(none, toxicity.fit(none.selectExpr("text", "1 as toxic"))).count() == 0


def test_fingerprints_follow_edits(docs, none):
    got = syncmer_fingerprint.fingerprint_edited(docs.filter("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    by_id = {r.doc_id: r for r in got}
    order = sorted((i, t or "") for i, t in dict(r for r in ROWS if r[0] is not None).items())
    for (doc, text), (_, after) in zip(order, order[1:] + order[:1]):
        changed = len(text) // 4
        edited = text[:len(text) - changed] + after[:changed]
        assert by_id[doc].n_chars == len(text)
        assert by_id[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= by_id[doc].near_next <= 1 and 0 <= by_id[doc].near_edited <= 1
    assert by_id[7].fingerprint == by_id[60].fingerprint
    assert by_id[66].near_edited > 0.5 > by_id[66].near_next
    assert syncmer_fingerprint.fingerprint_edited(none).count() == 0


def test_fingerprints_follow_a_moved_text(spark):
    rng = random.Random(4)
    # Made-up words.
    first, text, other = (" ".join(str(rng.random()) for _ in range(n)) for n in (600, 3000, 3000))
    pairs = spark.createDataFrame([(text, f"{first} {text}"), (f"{first} {text}", text), (text, other)], "a string, b string")
    for column in "ab":
        pairs = syncmer_fingerprint.with_fingerprint(pairs, column, f"of_{column}")
    longer, shorter, different = (r[0] for r in pairs.select(
        syncmer_fingerprint.likeness(F.col("of_a"), F.col("of_b"))).collect())
    assert longer > 0.6 and shorter > 0.6 and different < 0.1


def arc(version, records):
    """A made-up ARC file."""
    fields = ["URL IP-address Archive-date Content-type Archive-length",
              "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"]
    about = f"{version} 0 test\n{fields[version - 1]}\n".encode()
    more = " 200 - - 0 name" if version == 2 else ""
    parts = [f"filedesc://name 0.0.0.0 2001 text/plain{more} {len(about)}\n".encode() + about]
    parts += [f"\n{uri} 1.2.3.4 {date} text/html{more} {len(block)}\n".encode() + block for uri, date, block in records]
    return b"".join(parts)


def test_archives(spark, scratch):
    head, large = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n", b"\xff\r\n\r\nWARC/1.1\r\n" * 100
    first = [("http://a b/", "20010203040506", head + large), ("http://b/", "2002", head + b"small"), ("dns:c", "2002", b"")]
    second = [("http://d/", "20030101000000", head + large), ("http://e/", "2002", head + b"small")]
    archives = spark.createDataFrame([("one", arc(1, first)), ("two", arc(2, second)), ("empty", arc(1, []))],
                                     "path string, content binary")
    folder = os.path.join(scratch, "warc")
    web_archives.arc_to_warc(archives, folder)
    got = {r.uri: r for r in web_archives.read_warc(spark, folder).collect()}
    assert {u: (r.record_type, r.refers_to_uri) for u, r in got.items()} == {
        "http://a b/": ("revisit", "http://d/"), "http://b/": ("response", None), "dns:c": ("resource", None),
        "http://d/": ("response", None), "http://e/": ("response", None)}
    assert got["http://a b/"].date == "2001-02-03T04:05:06Z"
    for uri in ("http://a b/", "http://d/"):
        assert (got[uri].payload_bytes, got[uri].payload_digest) == (len(large), hashlib.sha1(large).hexdigest())
