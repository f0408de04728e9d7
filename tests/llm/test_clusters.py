"""Clusters of vectors against a plain k-means in Python integers."""

import hashlib
import math
import random

import numpy as np

from sparkmine.llm import clusters

VECTORS = "vec_id long, embedding array<float>, label int"


def brute_force(rows, components, k, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == components and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [nearest(v)[1] for _, v in kept]
        for n in range(len(centroids)):
            own = [v for (_, v), m in zip(kept, members) if m == n]
            if own:
                centroids[n] = [sum(c) // len(own) for c in zip(*own)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    inertia = [sum(d for _, m, d in found if m == n) for n in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, m, d, inertia[m], sum(inertia), names[m]) for i, m, d in found)


def test_clusters_match_brute_force(spark):
    """Made-up vectors with copies, ties, a repeated row, other lengths, nulls, NaN and infinity."""
    rng = random.Random(2)
    rows = [(k, [float(np.float32(rng.gauss(k % 3, 0.4))) for _ in range(8)]) for k in range(90)]
    rows += [(100 + k, rows[5][1]) for k in range(40)] + [rows[7]]
    rows += [(200, None), (201, []), (202, [0.5] * 7), (203, [None] + [0.5] * 7), (204, [math.nan] * 8), (205, [math.inf] + [0.0] * 7), (206, [-0.0] * 8)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], VECTORS).repartition(5)
    for k, rounds in ((8, 10), (3, 2), (500, 1)):
        got = sorted(tuple(r) for r in clusters.cluster_vectors(frame, components=8, k=k, rounds=rounds).collect())
        assert got == brute_force(rows, 8, k, rounds)


def test_no_usable_vector(spark):
    none = clusters.cluster_vectors(spark.createDataFrame([(1, None, 0)], VECTORS), components=8)
    assert none.count() == 0 and none.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def test_encoding_is_lossless_and_widens_for_copies():
    rng = np.random.default_rng(1)
    varied, copies = rng.integers(-50, 50, (3000, 8)), np.repeat(rng.integers(-50, 50, (3, 8)), 100, axis=0)
    for values in (varied, copies, varied[:, :6], varied[:1]):
        width, entries, codes = clusters.encode_chunk(values)
        assert (np.hstack([e[c] for e, c in zip(entries, codes)]) == values).all() and width * len(codes) == values.shape[1]
    assert clusters.encode_chunk(copies)[0] == 8 and clusters.encode_chunk(varied)[0] == 1
