"""Exact search for the largest integer inner products.

Candidates are stored by descending length.  A query needs no vector shorter than
its present k-th score divided by the query's own length (Cauchy-Schwarz).  For the
others, both sides are rotated so that most of their length lies in the first
coordinates; the product over those plus the lengths of what is left bounds the
whole product, and only vectors whose bound reaches the k-th score are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.common import saved

SLACK = 1e-6


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector, norm): floor(scale * x) of each component, for vectors without null or non-finite ones."""
    sound = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    return vectors.filter(sound).select("vec_id", scaled.alias("vector")).withColumn("norm", norm)


def matrix(lists: Iterable[Iterable[int]], width: int) -> np.ndarray:
    """Rows of integers, shorter vectors filled with zeros."""
    rows = [np.asarray(x, dtype=np.int64) for x in lists]
    if all(len(r) == width for r in rows) and rows:
        return np.stack(rows)
    out = np.zeros((len(rows), width), np.int64)
    for k, r in enumerate(rows):
        out[k, : len(r)] = r
    return out


class Queries:
    """A block of queries with their best k candidates so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.vectors, self.rotation, self.k = ids, vectors, rotation, k
        self.head = max(1, vectors.shape[1] // 4)
        rotated = vectors @ rotation
        self.first = rotated[:, : self.head]
        self.norm = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        self.rest = np.sqrt((rotated[:, self.head :] ** 2).sum(axis=1))
        self.least = np.full(len(ids), -np.inf)  # what a score must reach
        self.best = np.zeros((0, 3), np.int64)  # query, score, candidate

    def scores(self, q: np.ndarray, c: np.ndarray, vectors: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """The inner products of the queries at ``q`` with the ``vectors`` at ``c``, pair by pair.

        If these are many of all pairs, one multiplication of matrices takes less time than to gather them.  It uses floating-point
        numbers, so only if all sums on the way are small enough to be exact.
        """
        if 16 * len(q) > len(self.vectors) * len(vectors) and self.norm.max() * norm.max() < 2.0**52:
            return (self.vectors.astype(float) @ vectors.T.astype(float))[q, c].astype(np.int64)
        parts = [slice(k, k + 200_000) for k in range(0, len(q), 200_000)]
        return np.concatenate([np.zeros(0, np.int64), *(np.einsum("ij,ij->i", self.vectors[q[p]], vectors[c[p]]) for p in parts)])

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> bool:
        """Takes in candidates, none longer than those before; False once none shorter can matter."""
        norm = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        active = np.flatnonzero(self.norm * norm.max(initial=0) * (1 + SLACK) + SLACK >= self.least)
        if not len(active) or not len(ids):
            return bool(len(active))
        rotated = vectors @ self.rotation
        rest = np.sqrt((rotated[:, self.head :] ** 2).sum(axis=1))
        bound = self.first[active] @ rotated[:, : self.head].T + np.outer(self.rest[active], rest)
        bound += SLACK * (1 + np.outer(self.norm[active], norm))
        q, c = np.nonzero((bound >= self.least[active, None]) & (self.ids[active, None] != ids))
        q = active[q]
        score = self.scores(q, c, vectors, norm)
        enough = score >= self.least[q]
        rows = np.concatenate([self.best, np.column_stack([q[enough], score[enough], ids[c[enough]]])])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        rank = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.best = rows[rank < self.k]
        full = rows[rank == self.k - 1]
        self.least[full[:, 0]] = np.maximum(self.least[full[:, 0]], full[:, 1])
        return True


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, queries_per_pass: int = 4096, sample_rows: int = 5000) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k largest inner products with the other rows of ``vectors``.

    Both tables have vec_id and embedding, whose components become floor(scale * x).
    Equal scores go to the smaller vec_id.  Vectors that are null or hold null or
    non-finite components take no part; of vectors of different length, the
    shorter counts as filled with zeros.  Candidates are read once per ``queries_per_pass`` queries.
    The rotation and the first bounds come from the ``sample_rows`` longest vectors; they only save time.
    """
    spark = vectors.sparkSession
    numbers = whole_numbers(vectors, scale)
    candidates = saved(numbers.repartitionByRange(F.desc("norm")).sortWithinPartitions(F.desc("norm")))
    asked = saved(whole_numbers(queries, scale).select("vec_id", "vector"))
    n, width = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, candidates.agg(F.max(F.size("vector"))).first()[0] or 0)
    passes = max(1, -(-n // queries_per_pass))
    longest = candidates.orderBy(F.desc("norm"), "vec_id").limit(sample_rows).select("vec_id", "vector").toPandas()
    ids, top = longest["vec_id"].to_numpy(np.int64), matrix(longest["vector"], width)
    rotation = np.linalg.svd(top.T.astype(float) @ top)[0] if len(top) else np.eye(width)

    def search(part: int) -> DataFrame:
        own = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part).toPandas()
        block = Queries(own["vec_id"].to_numpy(np.int64), matrix(own["vector"], width), rotation, k)
        for start in range(0, len(top), 1000):
            block.offer(ids[start : start + 1000], top[start : start + 1000])
        block.best = np.zeros((0, 3), np.int64)  # the pass finds them again; only the bounds stay
        shared = spark.sparkContext.broadcast(block)

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = shared.value
            state = Queries(block.ids, block.vectors, block.rotation, k)
            state.least = block.least.copy()
            for batch in batches:
                for start in range(0, len(batch), 1000):
                    rows = batch.slice(start, 1000)
                    if not state.offer(rows.column(0).to_numpy(), matrix(rows.column(1).to_numpy(zero_copy_only=False), width)):
                        break
            best = state.best
            yield pa.RecordBatch.from_arrays([pa.array(state.ids[best[:, 0]]), pa.array(best[:, 2]), pa.array(best[:, 1])], ["query_id", "vec_id", "score"])

        return candidates.select("vec_id", "vector").mapInArrow(scan, "query_id long, vec_id long, score long")

    found = search(0)
    for part in range(1, passes):
        found = found.union(search(part))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 largest inner products of every hundredth embedding with all others."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
