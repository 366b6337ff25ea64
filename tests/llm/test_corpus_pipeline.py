"""The stages that prepare a corpus, on made-up documents with odd rows among them."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long, _id string, _hash string, score string, rest string, `a.b` string"
PASSAGE = " ".join(f"passage{i}" for i in range(60))
LINE = "a line that several documents share"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    out = [(i, words(rng, 80)) for i in range(40)]
    out += [(40, out[3][1]), (41, out[3][1]), (3, out[3][1]), (None, out[5][1]), (None, words(rng, 50))]
    out += [(50, None), (51, ""), (52, " \n"), (60, f"{words(rng, 90)} {PASSAGE}"), (61, f"{PASSAGE} {words(rng, 90)}")]
    out += [(70 + i, f"{words(rng, 60)}\n{LINE}\n{words(rng, 60)}") for i in range(4)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, len(t or ""), f"m{n}", "h", "s", "r", "d") for n, (i, t) in enumerate(rows)],
                                 SCHEMA).repartition(3)


def texts_by_mark(df):
    """Texts by the column that numbers the input rows; all other columns must be as they were."""
    found = df.collect()
    assert df.columns == ["doc_id", "text", "n_chars", "_id", "_hash", "score", "rest", "a.b"]
    assert all((r["_hash"], r.score, r.rest, r["a.b"]) == ("h", "s", "r", "d") for r in found)
    assert all(r.n_chars == len(r.text or "") for r in found)
    return {int(r["_id"][1:]): r.text for r in found}


def test_toxic_documents_go(spark, docs, rows, scratch):
    rng = random.Random(3)
    # Made-up texts; "vile" words stand for insults.
    labelled = [(1000 + i, words(rng, 20) + " plain words here" + " vilea vileb vilec" * (i % 3 == 0), int(i % 3 == 0))
                for i in range(300)]
    more = spark.createDataFrame([(i, t, len(t), f"m{i}", "h", "s", "r", "d") for i, t, _ in labelled], SCHEMA)
    spark.createDataFrame([(i, y) for i, _, y in labelled] + [(None, None), (5, None)],
                          "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = texts_by_mark(corpus_pipeline.drop_toxic(spark, docs.unionByName(more), scratch))
    assert kept == {n: t or "" for n, (_, t) in enumerate(rows)} | {i: t for i, t, y in labelled if not y}


def test_shared_lines_stay_once(spark, docs, rows):
    kept = texts_by_mark(corpus_pipeline.drop_shared_lines(spark, docs, ""))
    assert len(kept) == len(rows)
    assert [n for n, t in kept.items() if LINE in t] == [max(n for n, (_, t) in enumerate(rows) if LINE in (t or ""))]


def test_one_of_each_group_of_copies_stays(spark, docs, rows):
    kept = texts_by_mark(corpus_pipeline.drop_near_copies(spark, docs, ""))
    ids = [rows[n][0] for n in kept]
    assert sorted(i for i in ids if i is not None) == [*range(40), 50, 60, 61, 70, 71, 72, 73]
    assert ids.count(None) == 1


def test_repeated_passages_go(spark, docs, rows):
    alone = docs.filter("doc_id >= 50")
    kept = texts_by_mark(corpus_pipeline.drop_repeated_passages(spark, alone, ""))
    assert len(kept) == alone.count()
    for n, text in kept.items():
        assert PASSAGE not in text
        assert PASSAGE in (rows[n][1] or "") or text == (rows[n][1] or "")


def test_every_token_is_packed(spark, docs):
    pieces = corpus_pipeline.pack_sequences(spark, docs.filter("doc_id < 60").dropDuplicates(["doc_id"]), "")
    for r in pieces.groupBy("doc_id").agg(F.sum("length").alias("packed"), F.max("doc_tokens").alias("all")).collect():
        assert r.packed == r["all"] > 0


def test_all_stages_run_in_order(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/a/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch}/b/documents.parquet")
    for folder in "ab":
        spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int").write.parquet(f"{scratch}/{folder}/labels.parquet")
    kept = corpus_pipeline.run(spark, f"{scratch}/a").select("doc_id").distinct().count()
    assert 40 <= kept <= 48
    assert corpus_pipeline.run(spark, f"{scratch}/b").count() == 0
