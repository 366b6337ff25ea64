"""Find toxic passages in documents and score how likely each document is toxic.

Every word gets its log-odds between toxic and other labelled documents, shrunk
by a Dirichlet prior and by how uncertain they are.  A linear-time scan over a
text's word scores then finds every maximal-scoring segment.  Extreme-value
statistics say how far each segment exceeds the best one that a clean text of
that length would show by chance; the sum of these excesses gives the score.

How scores of clean texts decay and how much an excess means are learned from
texts that the word weights have not seen: the labelled documents are split
into folds, and each fold is scanned with weights from the others.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from sightline.llm.documents import keyed
from sightline.llm.storage import checkpointed
from sightline.sources.tables import read_table

# Thai to Khmer, kana and Han, which are written without spaces: each letter counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
WORD = re.compile(rf"[{UNSPACED}]|[^\W\d_{UNSPACED}]+")
# Labelled documents that the model is fitted on at most, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
# Weight of the prior, in documents.
PRIOR_DOCUMENTS = 50.0
# What every word takes from a segment's score.
WORD_COST = 0.5
FAMILY_WORDS = 5
FOLDS = 5
# Word scores of clean texts are counted in steps of this size.
SCORE_STEP = 1 / 64


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def segments(scores: list[float]) -> list[tuple[float, int, int]]:
    """All maximal-scoring segments (sum, first, last position) of a sequence, in linear time."""
    sums = list(accumulate(scores, initial=0.0))
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, last, next lower start
    for position in [i for i, score in enumerate(scores) if score > 0]:
        low, high, first = sums[position], sums[position + 1], position
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= low:
                j = found[j][4]
            if j < 0 or found[j][1] >= high:
                break
            low, first = found[j][0], found[j][2]
            del found[j:]
        found.append((low, high, first, position, j))
    return [(high - low, first, last) for low, high, first, last, _ in found]


@dataclass
class ToxicityModel:
    """Scores of words (0 for all others), the decay rate of chance segment scores, and the calibration."""

    weights: dict[str, float]
    decay: float = 1.0
    calibration: tuple[float, float, float] = (1.0, 1.0, -4.0)

    def scores(self, tokens: list[str]) -> list[float]:
        weight = self.weights.get
        return [weight(w, 0.0) - WORD_COST for w in tokens]

    def passages(self, tokens: list[str]) -> list[tuple[float, int, int]]:
        """Significant segments (excess, first word, last word)."""
        by_chance = math.log(len(tokens) + 1)
        return [(self.decay * s - by_chance, a, b) for s, a, b in segments(self.scores(tokens))
                if self.decay * s > by_chance]

    def probability(self, passages: list[tuple[float, int, int]]) -> float:
        return 1 / (1 + math.exp(-sum(b * x for b, x in zip(self.calibration, evidence(passages)))))


def evidence(passages: list[tuple[float, int, int]]) -> tuple[float, float, float]:
    """What the calibration weighs: how far passages exceed chance, whether there are any, and a constant."""
    return math.log1p(sum(excess for excess, _, _ in passages)), float(bool(passages)), 1.0


def family(tokens: list[str]) -> int:
    """A number that copies and near copies of a text mostly share: its smallest shingle hash."""
    return min((xxhash.xxh3_64_intdigest(" ".join(tokens[i:i + FAMILY_WORDS])) >> 1
                for i in range(max(1, len(tokens) - FAMILY_WORDS + 1))))


def decay_rate(scores: np.ndarray, counts: np.ndarray) -> float:
    """The positive x at which the word scores s of clean texts have a mean of exp(x s) of 1."""
    if not (scores > 0).any():
        return 1.0
    low, high = 0.0, 50.0
    for _ in range(60):
        x = (low + high) / 2
        low, high = (low, x) if counts @ np.exp(np.minimum(x * scores, 600)) > counts.sum() else (x, high)
    return max(low, 1e-3)


def calibrate(x: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Weights of a logistic curve over rows of evidence, with a weak pull towards 1, 1 and -2."""
    usual = np.array([1.0, 1.0, -2.0])
    beta = usual.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (labels - p) - 0.1 * (beta - usual)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), gradient)
        beta = beta + step / max(1.0, float(np.abs(step).max()) / 2)
    return tuple(beta.tolist())


def word_weights(texts: DataFrame) -> list[dict[str, float]]:
    """Log-odds of words for each fold, from the other folds only, and last from all of them; words with 0 are left out.

    Takes rows (toxic, family, words).  A family of near copies counts once for each word.
    """
    fold = F.pmod("family", F.lit(FOLDS))
    sizes = np.zeros((2, FOLDS + 1))  # families by label and fold; the last fold is none
    for r in texts.groupBy("toxic", fold.alias("fold")).agg(F.count_distinct("family").alias("n")).collect():
        sizes[r.toxic, r.fold] = r.n
    sizes = sizes.sum(axis=1, keepdims=True) - sizes
    seen = texts.select("toxic", "family", F.explode("words").alias("word")).distinct()
    counts = seen.groupBy("word").agg(*[
        F.array(*[F.count(F.when((F.col("toxic") == label) & (fold != k), 1)) for k in range(FOLDS + 1)]).alias(name)
        for label, name in enumerate(("clean", "toxic"))])
    # A word of a single family is always too uncertain to have a weight.
    counts = counts.filter(F.col("clean")[FOLDS] + F.col("toxic")[FOLDS] > 1)
    counts = counts.select("word", F.posexplode(F.arrays_zip("clean", "toxic")).alias("fold", "n")).filter(
        "n.clean + n.toxic > 0")

    def of(label: int) -> Column:
        return F.element_at(F.array(*[F.lit(float(n)) for n in sizes[label]]), F.col("fold") + 1)

    clean, toxic = F.col("n.clean"), F.col("n.toxic")
    prior = (clean + toxic) * PRIOR_DOCUMENTS / (of(0) + of(1))

    def odds(n: Column, all_of: Column) -> Column:
        return F.log((n + prior) / (all_of + PRIOR_DOCUMENTS + 1 - n - prior))

    weighed = (counts.withColumn("odds", odds(toxic, of(1)) - odds(clean, of(0)))
               .withColumn("doubt", 1 / (toxic + prior) + 1 / (clean + prior))
               .filter(F.col("odds") * F.col("odds") > F.col("doubt"))
               .select("fold", "word", (F.col("odds") - F.col("doubt") / F.col("odds")).alias("weight")))
    weights: list[dict[str, float]] = [{} for _ in range(FOLDS + 1)]
    for r in weighed.collect():  # words that tell the labels apart in a bounded sample
        weights[r.fold][r.word] = r.weight
    return weights


def fit(labelled: DataFrame) -> ToxicityModel:
    """Fit a model on rows (text, toxic); ``toxic`` is 0 or 1.

    Without toxic or without other rows no word has a weight and every text
    gets the same low score.
    """
    def tokenized(batches):
        for batch in batches:
            tokens = [words(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").cast(pa.int32()), pa.array([family(t) for t in tokens], pa.int64()),
                 pa.array(tokens, pa.list_(pa.string()))], ["toxic", "family", "words"])

    texts = checkpointed(labelled.filter("text is not null and toxic in (0, 1)").select("text", "toxic").mapInArrow(
        tokenized, "toxic int, family long, words array<string>"))
    if texts.select("toxic").distinct().count() < 2:
        return ToxicityModel({})
    *unseen, weights = word_weights(texts)
    models = [ToxicityModel(w) for w in unseen]

    def clean_scores(batches):
        for batch in batches:
            scores = [s for number, tokens in zip(batch.column("family").to_pylist(), batch.column("words").to_pylist())
                      for s in models[number % FOLDS].scores(tokens)]
            steps, n = np.unique(np.rint(np.array(scores) / SCORE_STEP).astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(steps), pa.array(n)], ["step", "n"])

    found = (texts.filter("toxic = 0").mapInArrow(clean_scores, "step long, n long")
             .groupBy("step").agg(F.sum("n").alias("n")).toPandas())  # at most one row for each step
    decay = decay_rate(found["step"].to_numpy() * SCORE_STEP, found["n"].to_numpy(dtype=float))
    models = [ToxicityModel(w, decay) for w in unseen]

    def weighed(batches):
        for batch in batches:
            rows = [evidence(models[number % FOLDS].passages(tokens))
                    for number, tokens in zip(batch.column("family").to_pylist(), batch.column("words").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.float64()) for c in np.reshape(rows, (-1, 3)).T),
                                              batch.column("toxic")], ["excess", "any", "one", "toxic"])

    found = texts.mapInArrow(weighed, "excess double, any double, one double, toxic int").toPandas().to_numpy(dtype=float)
    return ToxicityModel(weights, decay, calibrate(found[:, :3], found[:, 3]))


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept from training: one in five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``most`` labelled documents (doc_id, toxic) that aren't held out."""
    chosen = (labels.filter(~held_out("doc_id") & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def score_documents(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``rest`` (the other input columns), ``text``, ``score`` from 0 to 1 and ``passages`` for every input row.

    ``passages`` lists the significant toxic segments: first and last word
    (counted from 0) and how far each exceeds chance.  Null and empty texts
    have none, and score as a text without any toxic word.
    """
    rows = keyed(docs, id_column, text_column, keep_all=True).select("text", "rest")
    passage = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("excess", pa.float64())]))

    def scored(batches):
        for batch in batches:
            found = [model.passages(words(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), batch.column("text"),
                 pa.array([model.probability(f) for f in found], pa.float64()),
                 pa.array([[{"first": a, "last": b, "excess": s} for s, a, b in f] for f in found], passage)],
                ["rest", "text", "score", "passages"])

    schema = (rows.select("rest", "text").schema.add("score", "double")
              .add("passages", ArrayType(StructType.fromDDL("first int, last int, excess double"))))
    return rows.mapInArrow(scored, schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    return score_documents(docs, model).select(
        "rest.doc_id", held_out("rest.doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
