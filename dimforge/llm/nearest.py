"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors gives a neighbour graph, which is cut into
parts of equal size with few edges between them. A small classifier learns to
tell the part from the vector. It then files every vector under its most
probable part and sends a query to the several most probable ones, where all
vectors are compared exactly. How many parts a query visits is read off the
sample: enough to find the wanted share of its true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.groups import per_group
from dimforge.llm.vectors import matrix, usable
from dimforge.session import materialize

#: Rows of vectors, and of queries, that are compared at a time.
BLOCK = 4096


@dataclass
class Router:
    """A network with one hidden layer that rates the parts for a vector."""

    weights: list[np.ndarray]
    visits: int = 1

    def ranked(self, x: np.ndarray) -> np.ndarray:
        """Parts for each vector, the most probable first."""
        a, b, c, d = self.weights
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        return np.argsort(-(np.tanh(x @ a + b) @ c + d), axis=1, kind="stable")


def balanced_parts(neighbours: np.ndarray, parts: int, rounds: int = 15, seed: int = 0) -> np.ndarray:
    """Cut a neighbour graph into equal parts: nodes move to the part of most
    of their neighbours, the most decided first, while it has room."""
    n = len(neighbours)
    rng = np.random.default_rng(seed)
    part = rng.permutation(n) % parts
    room = -(-n // parts)
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        rows = np.repeat(np.arange(n), neighbours.shape[1])
        np.add.at(votes, (rows, part[neighbours.ravel()]), 1)
        np.add.at(votes, (neighbours.ravel(), part[rows]), 1)
        votes += rng.random(votes.shape) * 0.5
        free = [room] * parts
        wishes = np.argsort(-votes, axis=1)
        for i in np.argsort(-votes.max(1)):
            for p in wishes[i]:
                if free[p]:
                    free[p] -= 1
                    part[i] = p
                    break
    return part


def train_router(x: np.ndarray, parts: int, k: int, found: float, hidden: int = 64,
                 steps: int = 400, seed: int = 0) -> Router:
    """Learn a router from sampled vectors (rows of `x`)."""
    near = np.empty((len(x), k), np.int64)
    for i in range(0, len(x), 256):  # a few rows at a time, for the driver's memory
        scores = x[i:i + 256] @ x.T
        scores[np.arange(len(scores)), i + np.arange(len(scores))] = -np.inf
        near[i:i + 256] = np.argsort(-scores, axis=1)[:, :k]
    parts = max(1, min(parts, len(x) // 8))
    part = balanced_parts(near, parts, seed=seed)
    rng = np.random.default_rng(seed)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    w = [rng.normal(0, 1, (x.shape[1], hidden)), np.zeros(hidden),
         rng.normal(0, 0.1, (hidden, parts)), np.zeros(parts)]
    m, v = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w]
    for step in range(1, steps + 1):
        some = rng.integers(len(x), size=512)
        h = np.tanh(unit[some] @ w[0] + w[1])
        p = h @ w[2] + w[3]
        p = np.exp(p - p.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        p[np.arange(len(some)), part[some]] -= 1
        p /= len(some)
        back = (p @ w[2].T) * (1 - h * h)
        for i, g in enumerate((unit[some].T @ back, back.sum(0), h.T @ p, p.sum(0))):
            m[i] = 0.9 * m[i] + 0.1 * g
            v[i] = 0.99 * v[i] + 0.01 * g * g
            w[i] = w[i] - 0.01 * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(v[i] / (1 - 0.99 ** step)) + 1e-9)
    router = Router(w)
    ranked = router.ranked(x)
    visit = np.argsort(ranked, axis=1)  # place of each part in a vector's ranking
    needed = visit[np.arange(len(x))[:, None], ranked[near, 0]] + 1
    router.visits = next(n for n in range(1, parts + 1) if (needed <= n).mean() >= found or n == parts)
    return router


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, parts: int = 16,
                       sample: int = 6000, found: float = 0.96) -> DataFrame:
    """The `k` nearest rows of every row for which `is_query` is true.

    Takes `vec_id` and `embedding`; nearness is the inner product in double
    precision. Returns `query_id, rank, vec_id, score`, nearest first, ties to
    the smaller vec_id. The router is fitted on at most `sample` vectors; all
    are indexed and all compared exactly within the parts a query visits, which
    are enough to find the share `found` of neighbours in the sample.

    Rows without vec_id, and vectors that are NULL, zero, hold NULL or
    non-finite components or have another length than most, take no part. A row
    is not its own neighbour, nor is another row with its vec_id. An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        F.col("vec_id").isNotNull() & usable("embedding")).withColumn("code", F.xxhash64("embedding"))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == common["n"])
    # Of equal vectors, those with the smallest ids are enough for any result.
    nth = F.row_number().over(Window.partitionBy("code").orderBy("vec_id"))
    filed = rows.select("vec_id", "embedding", "code").distinct().withColumn("nth", nth).where(
        F.col("nth") <= k + 1)
    chosen = (rows.select("code", "embedding").orderBy("code").limit(sample).distinct()
              .orderBy("code").toArrow())
    router = train_router(matrix(chosen["embedding"]), parts, min(k, max(len(chosen) - 1, 1)), found)

    def routed(frame: DataFrame, visits: int) -> DataFrame:
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    best = router.ranked(matrix(batch.column("embedding")))[:, :visits]
                    lists = pa.FixedSizeListArray.from_arrays(
                        pa.array(best.ravel().astype(np.int32)), best.shape[1])
                    yield batch.append_column("parts", lists.cast(pa.list_(pa.int32())))

        return frame.mapInArrow(route, "id long, embedding array<double>, parts array<int>").select(
            "id", "embedding", F.explode("parts").alias("part"))

    questions = rows.where("asks").select("vec_id", "code", "embedding")
    stored = materialize(routed(filed.select(F.col("vec_id").alias("id"), "embedding"), 1))
    asked = materialize(routed(questions.groupBy("code").agg(F.any_value("embedding").alias("embedding"))
                               .select(F.col("code").alias("id"), "embedding"), router.visits))
    blocks = [{r["part"]: -(-r["count"] // BLOCK) for r in f.groupBy("part").count().collect()}
              for f in (stored, asked)]

    def dealt(frame: DataFrame, own: dict, other: dict, asks: bool) -> DataFrame:
        """Each row to its own block and every block of the other side."""
        table = F.create_map(*[F.lit(x) for p in range(parts) for x in (p, own.get(p, 1))])
        others = F.create_map(*[F.lit(x) for p in range(parts) for x in (p, other.get(p, 1))])
        block = F.pmod(F.xxhash64("id", F.lit(3)), table[F.col("part")])
        frame = frame.withColumn("b", block).withColumn(
            "o", F.explode(F.sequence(F.lit(0), others[F.col("part")] - 1)))
        pair = ("b", "o") if asks else ("o", "b")
        return frame.select(F.xxhash64("part", *[F.col(c).cast("long") for c in pair]).alias("work"),
                            F.lit(asks).alias("asks"), "id", "embedding")

    work = (dealt(asked, blocks[1], blocks[0], True).unionByName(dealt(stored, blocks[0], blocks[1], False))
            .repartition("work").sortWithinPartitions("work"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in per_group(batches, "work"):
            asks = group["asks"].to_numpy()
            ids, x = group["id"].to_numpy(), matrix(group["embedding"])
            q, c = x[asks], x[~asks]
            if not len(q) or not len(c):
                continue
            candidates = ids[~asks]
            for i in range(0, len(q), 512):
                scores = q[i:i + 512] @ c.T
                last = max(scores.shape[1] - k - 1, 0)
                row, at = np.nonzero(scores >= np.partition(scores, last, axis=1)[:, last, None])
                order = np.lexsort((candidates[at], -scores[row, at], row))
                row, at = row[order], at[order]
                first = np.searchsorted(row, row)
                top = np.arange(len(row)) - first <= k
                row, at = row[top], at[top]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[asks][i + row]), pa.array(candidates[at]), pa.array(scores[row, at])],
                    ["code", "vec_id", "score"])

    near = Window.partitionBy("code").orderBy(F.desc("score"), "vec_id")
    hits = (work.mapInArrow(search, "code long, vec_id long, score double")
            .withColumn("n", F.row_number().over(near)).where(F.col("n") <= k + 1)
            .groupBy("code").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("hits")))
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, k)
    return (questions.select(F.col("vec_id").alias("query_id"), "code").distinct().join(hits, "code")
            .select("query_id", F.posexplode(others).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score"))
