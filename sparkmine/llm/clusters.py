"""k-means clusters of integer vectors, exact and the same on every run.

Vectors are kept in chunks whose blocks of neighbouring components are dictionary-encoded: each
distinct subvector of a block stands once in the chunk's dictionary, and vectors hold codes.
A round computes the distance from every dictionary entry to the centroids once; a vector's
distances are sums of such parts by its codes, and new centroids follow from how often
each entry occurs in each cluster.  Only centroids and sums per cluster leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import stored

CHUNK = "vec_id array<bigint>, width int, sizes array<int>, entries array<int>, codes array<int>"
#: Below this size of components, squared distances of up to 512 components stay exact in 64 bits.
LARGEST = 2**26


def encode_chunk(values: np.ndarray) -> tuple[int, list[np.ndarray], list[np.ndarray]]:
    """(block width, dictionary of each block, codes of each block) of vectors in rows, without loss.

    Blocks start as single components.  Neighbours are merged in pairs as long as that makes the whole
    encoding smaller: the more vectors repeat, the wider the blocks.
    """
    width, pairs = 1, [np.unique(column, return_inverse=True) for column in values.T]
    entries, codes = [e[:, None] for e, _ in pairs], [c for _, c in pairs]
    while len(codes) > 1 and len(codes) % 2 == 0:
        wider = []
        for k in range(0, len(codes), 2):
            size = len(entries[k + 1])
            joint, code = np.unique(codes[k] * size + codes[k + 1], return_inverse=True)
            wider.append((np.hstack([entries[k][joint // size], entries[k + 1][joint % size]]), code))
        if sum(e.size + c.size for e, c in wider) >= sum(e.size for e in entries) + sum(c.size for c in codes):
            break
        width, entries, codes = 2 * width, [e for e, _ in wider], [c for _, c in wider]
    return width, entries, codes


class Chunk:
    """One dictionary-encoded chunk of vectors."""

    def __init__(self, row: pa.RecordBatch):
        self.vec_id = row.column(0).flatten()
        width, sizes = row.column(1)[0].as_py(), row.column(2).flatten().to_numpy()
        entries = row.column(3).flatten().to_numpy().astype(np.int64).reshape(-1, width)
        self.entries = np.split(entries, np.cumsum(sizes)[:-1])
        self.codes = row.column(4).flatten().to_numpy().reshape(len(sizes), -1)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid (ties: the smaller), and its squared distance."""
        distances = np.zeros((len(self.vec_id), len(centroids)), np.int64)
        for entries, codes, part in zip(self.entries, self.codes, np.split(centroids, len(self.entries), axis=1)):
            distances += np.stack([((entries - p) ** 2).sum(axis=1) for p in part], axis=1)[codes]
        return distances.argmin(axis=1), distances.min(axis=1)

    def sums(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """Componentwise sums by cluster, with the number of vectors as a last column."""
        found = []
        for entries, codes in zip(self.entries, self.codes):
            times = np.bincount(codes.astype(np.int64) * k + cluster, minlength=len(entries) * k).reshape(-1, k)
            found.append(times.T @ entries)
        return np.hstack([*found, np.bincount(cluster, minlength=k)[:, None]])


def chunks_of(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield Chunk(batch.slice(k, 1))


def integer_vectors(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """(vec_id, vector): floor(scale * x) of each component of ``embedding``, without vectors of another
    length and those that hold a null, NaN or infinity."""
    usable = (F.size("embedding") == components) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.filter(usable).select(F.col("vec_id").cast("bigint").alias("vec_id"), scaled.alias("vector"))


def encoded(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) as chunks; each Arrow batch makes one."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(1).flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            if np.abs(values).max() >= LARGEST:
                raise ValueError(f"a scaled component reaches {LARGEST}; distances would not be exact")
            width, entries, codes = encode_chunk(values)
            whole = [batch.column(0), [width], [len(e) for e in entries], np.concatenate(entries).ravel(), np.concatenate(codes)]
            types = [pa.list_(pa.int64()), pa.int32(), *[pa.list_(pa.int32())] * 3]
            yield pa.RecordBatch.from_arrays([pa.array(v if t == pa.int32() else [v], t) for v, t in zip(whole, types)], ["vec_id", "width", "sizes", "entries", "codes"])

    return stored(vectors.mapInArrow(encode, CHUNK))


def summed(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Chunk.sums() over all vectors, each counted to its nearest centroid."""
    k, width = len(centroids), centroids.shape[1] + 1

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width), np.int64)
        for chunk in chunks_of(batches):
            total += chunk.sums(chunk.nearest(centroids)[0], k)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * width)), pa.array(total.ravel())], ["cell", "total"])

    result = np.zeros(k * width, np.int64)
    for row in chunks.mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        result[row.cell] = row.total
    return result.reshape(k, width)


def cluster_vectors(vectors: DataFrame, components: int, k: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of the vectors (vec_id, embedding).

    Components count as floor(scale * x).  Centroids start as the ``k`` vectors with the smallest
    SHA-256 of "seed:vec_id" and move ``rounds`` times to the componentwise mean, rounded down; an
    empty cluster keeps its centroid.  Distances are squared.  Vectors of another length than ``components``, or with a
    null, NaN or infinite component, are left out.  Repeated rows count each; with fewer than ``k``
    vectors there are as many clusters as vectors.  Other columns are not read.
    """
    kept = integer_vectors(vectors, components, scale)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r.vector for r in kept.orderBy(drawn, "vector").limit(k).collect()], np.int64).reshape(-1, components)
    chunks = encoded(kept)
    for _ in range(rounds if len(centroids) else 0):
        sums = summed(chunks, centroids)
        filled = sums[:, -1] > 0
        centroids[filled] = sums[filled, :-1] // sums[filled, -1:]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks_of(batches):
            cluster, distance = chunk.nearest(centroids)
            yield pa.RecordBatch.from_arrays([chunk.vec_id, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stored(chunks.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def by_cluster(values: list, kind: str):
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    return assigned.select(
        "vec_id", "cluster", "distance",
        by_cluster([inertia.get(c, 0) for c in range(len(names))], "bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        by_cluster(names, "string").alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight clusters of all usable vectors of the table ``embeddings``."""
    return cluster_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"), components=64)
