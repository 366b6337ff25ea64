"""Exact top-k search by inner product: columnar branch and bound.

Candidates lie in groups of bounded size, each held column by column (one
array for each dimension).  A query adds up products one block of dimensions
at a time.  What the remaining dimensions can still add or take is at most the
product of both vectors' remaining lengths, so after each block the candidates
that can't reach the best k any more are dropped and the arrays compacted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.sources.tables import read_table

K = 5
QUERY_EVERY = 50
STEPS = 256
BLOCK_DIMENSIONS = 16
# Bytes of candidates that one task holds at a time.
GROUP_BYTES = 1 << 27
# Candidates that are worth a task of their own.
LEAST_ROWS = 2048
EXACT = 2.0 ** 53


def inner_products(query: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, as int64; beyond its range, the nearest int64."""
    if np.abs(query) @ np.abs(columns).max(axis=1, initial=0) < EXACT:
        return (query @ columns).astype(np.int64)
    limits = np.iinfo(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(query, column)) for column in columns.T]
    return np.array([min(max(x, limits.min), limits.max) for x in exact], dtype=np.int64)


class Columns:
    """Candidates in vertical layout; ``ids`` ascend and are unique."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.order = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")  # the most telling dimensions first
        self.columns = np.ascontiguousarray(vectors.T[self.order])
        self.cuts = [*range(0, len(self.order), BLOCK_DIMENSIONS), len(self.order)]
        self.rest = self._rest(self.columns)

    def _rest(self, columns: np.ndarray) -> np.ndarray:
        """Lengths of what follows each block, with some slack for rounding."""
        after = np.stack([np.sqrt(np.square(columns[cut:]).sum(axis=0)) for cut in self.cuts])
        return after + 1e-7 * after[:1]

    def best(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates but ``own``; ties go to smaller ids."""
        query = query[self.order]
        rest = self._rest(query[:, None])[:, 0]
        at = np.flatnonzero(self.ids != own)
        sums = np.zeros(len(self.ids))
        if len(at) < len(self.ids):
            sums[self.ids == own] = -np.inf
        here = slice(None)
        for block, (low, high) in enumerate(zip(self.cuts, self.cuts[1:]), 1):
            sums = sums + query[low:high] @ self.columns[low:high, here]
            if len(sums) <= k or high == len(query):
                continue
            reach = rest[block] * self.rest[block, here]
            near = sums + reach >= np.partition(sums - reach, -k)[-k]
            if near.mean() < 0.8:
                here = np.arange(len(self.ids))[here][near]
                sums = sums[near]
        here = np.arange(len(self.ids))[here]
        here = here[self.ids[here] != own]
        scores = inner_products(query, self.columns[:, here])
        if len(scores) > k:
            least = np.partition(scores, -k)[-k]
            above = np.flatnonzero(scores > least)
            chosen = np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])
            here, scores = here[chosen], scores[chosen]
        return self.ids[here], scores


def _vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dimensions)


def _search(dimensions: int, k: int, steps: int):
    """Partial results from rows sorted by group, candidates before queries, and id."""
    def search(batches):
        group, ids, vectors, index = None, [], [], None
        for batch in batches:
            if not len(batch):
                continue
            number = batch.column("part").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            own = batch.column("id").to_numpy()
            values = np.floor(steps * _vectors(batch.column("vector"), dimensions))
            cuts = np.flatnonzero((np.diff(number) != 0) | (asks[1:] != asks[:-1])) + 1
            out = []
            for start, end in zip([0, *cuts], [*cuts, len(number)]):
                if number[start] != group:
                    group, ids, vectors, index = number[start], [], [], None
                if not asks[start]:
                    ids.append(own[start:end])
                    vectors.append(values[start:end])
                    continue
                if index is None and ids:
                    all_ids = np.concatenate(ids)
                    first = np.diff(all_ids, prepend=all_ids[0] - 1) != 0
                    index = Columns(all_ids[first], np.concatenate(vectors)[first])
                    ids, vectors = [], []
                if index is not None:
                    out += [(own[i], *index.best(own[i], values[i], k)) for i in range(start, end)]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in out], [len(found) for _, found, _ in out])),
                     pa.array(np.concatenate([found for _, found, _ in out])),
                     pa.array(np.concatenate([scores for _, _, scores in out]))], ["query_id", "vec_id", "score"])
    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = K, steps: int = STEPS, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query`` holds for.

    Each component x counts as floor(``steps`` * x).  Returns query_id, rank
    (from 1), vec_id and score, exact; ties go to the smaller id.  A row is no
    candidate for itself.  Rows without an id, and vectors that are null or hold
    null or non-finite components, take no part.  Of rows that share an id, the
    one with the smallest vector counts; a shorter vector ends in zeros.
    """
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    rows = (vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), vector.alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .filter(F.col("id").isNotNull() & F.forall("vector", lambda x: F.abs(x) < float("inf"))))
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("dimensions")).first()
    dimensions = max(1, size.dimensions or 0)
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    groups = max(1, -(-size.n * dimensions * 8 // GROUP_BYTES), min(3 * tasks, size.n // LEAST_ROWS))
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(dimensions) - F.size("vector")))
    rows = rows.withColumn("vector", padded)
    candidates = rows.select(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("part"), F.lit(False).alias("asks"),
                             "id", "vector")
    queries = (rows.filter("asks").groupBy("id").agg(F.min("vector").alias("vector"))
               .select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part"),
                       F.lit(True).alias("asks"), "id", "vector"))
    found = (candidates.unionByName(queries).repartition("part").sortWithinPartitions("part", "asks", "id", "vector")
             .mapInArrow(_search(dimensions, k, steps), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar embeddings of every fiftieth one."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
