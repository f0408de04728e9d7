"""Similarity of entities over a sparse (entity, via, value) matrix.

The matrix is a long table, e.g. one row per (user, movie) rating.  Cosine
similarity of two entities is Σxy / √(Σx²·Σy²) with all three sums over the
vias both have (so one shared via scores 1.0); it is not mean-centred.
Pearson correlation is taken over the shared vias as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.ranking import top_k
from sparkmine.session import work_path
from sparkmine.sources.sinks import write_table


def item_matrix(ratings: DataFrame, user: str, item: str, value: str, ts: str | None = None) -> DataFrame:
    """Collapse repeated (user, item) values to their mean; rows with a NULL value are ignored.

    Gives one row per pair with at least one value: the mean, the number of
    values and, when ``ts`` is given, the largest ts among them.
    """
    valid = ratings.filter(F.col(value).isNotNull())
    aggs = [F.avg(value).alias("rating"), F.count(F.lit(1)).alias("n_ratings")]
    if ts:
        aggs.append(F.max(ts).alias("last_ts"))
    return valid.groupBy(user, item).agg(*aggs)


def co_ratings(matrix: DataFrame, entity: str, via: str, value: str, target, small_target: bool = False) -> DataFrame:
    """Each other entity's value next to the target's value on the same via.

    ``small_target``: the target has few enough vias to be broadcast, so that a via which most entities have lands in no single task.
    """
    target_rows = matrix.filter(F.col(entity) == F.lit(target)).select(
        F.col(via), F.col(value).alias("_y")
    )
    others = matrix.filter(F.col(entity) != F.lit(target)).select(entity, via, F.col(value).alias("_x"))
    return others.join(F.broadcast(target_rows) if small_target else target_rows, via, "inner")


def cosine_to_target(matrix: DataFrame, entity: str, via: str, value: str, target, min_common: int = 1,
                     small_target: bool = False) -> DataFrame:
    """Cosine similarity of every other entity with ``target`` over their shared vias.

    Columns: entity, score, n_common.  Entities with no shared via, or with an
    undefined score (a zero norm), have no row.
    """
    paired = co_ratings(matrix, entity, via, value, target, small_target)
    agg = paired.groupBy(entity).agg(
        F.sum(F.col("_x") * F.col("_y")).alias("_xy"),
        F.sum(F.col("_x") * F.col("_x")).alias("_xx"),
        F.sum(F.col("_y") * F.col("_y")).alias("_yy"),
        F.count(F.lit(1)).alias("n_common"),
    )
    score = F.try_divide(F.col("_xy"), F.sqrt(F.col("_xx") * F.col("_yy")))
    return (
        agg.filter(F.col("n_common") >= min_common)
        .select(entity, score.alias("score"), "n_common")
        .filter(F.col("score").isNotNull() & ~F.isnan("score"))
    )


def pearson_to_target(matrix: DataFrame, entity: str, via: str, value: str, target, min_common: int = 2,
                      small_target: bool = False) -> DataFrame:
    """Pearson correlation of every other entity with ``target`` over their shared vias.

    Means and deviations are taken over the shared vias only.  Undefined
    correlations (fewer than 2 shared vias, or zero variance on either side)
    have no row.
    """
    paired = co_ratings(matrix, entity, via, value, target, small_target)
    agg = paired.groupBy(entity).agg(
        F.covar_pop("_x", "_y").alias("_cov"),
        F.var_pop("_x").alias("_vx"),
        F.var_pop("_y").alias("_vy"),
        F.count(F.lit(1)).alias("n_common"),
    )
    pearson = F.try_divide(F.col("_cov"), F.sqrt(F.col("_vx") * F.col("_vy")))
    return agg.filter(
        (F.col("n_common") >= F.greatest(F.lit(2), F.lit(min_common)))
        & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    ).select(entity, pearson.alias("pearson"), "n_common")


def top_similar(scored: DataFrame, entity: str, score: str, k: int) -> DataFrame:
    """The k best by score, ties by n_common descending, then entity ascending, with rank 1..k.

    Scores are compared at 12 decimal places, so values equal up to floating
    point noise (1.0 and 1.0000000000000002) count as ties.
    """
    order: list[Column] = [F.round(score, 12).desc(), F.col("n_common").desc(), F.col(entity).asc()]
    return top_k(scored, order, k).select(F.col("rank").cast("int"), entity, score, "n_common")


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of every range, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def compare_blocks(table: pa.Table, min_common: int) -> pa.Table:
    """The cosine of every two entities of block i and block j, or of one block if i = j, that share ``min_common`` vias.

    An entity's vias lead to all the others that have them too, which are counted; sums are made for those that share enough.
    """
    entities, block, vs, xs = (table[c].combine_chunks() for c in ("e", "block", "vs", "xs"))
    v, x = (c.flatten().to_numpy(zero_copy_only=False) for c in (vs, xs))
    ids, e = np.unique(entities.to_numpy(), return_inverse=True)
    blocks = np.zeros(len(ids), np.int32)
    blocks[e] = block.to_numpy()
    e = np.repeat(e, np.diff(vs.offsets.to_numpy()))
    v = np.unique(v, return_inverse=True)[1]

    first, last = table["i"][0].as_py(), table["j"][0].as_py()
    right = np.flatnonzero(blocks[e] == last)
    right = right[np.argsort(v[right], kind="stable")]
    at = np.searchsorted(v[right], np.arange(v.max() + 2))
    others, ys = e[right], x[right]
    rows = np.argsort(e, kind="stable")
    own = np.searchsorted(e[rows], np.arange(len(ids) + 1))
    found = []
    for a in np.flatnonzero(blocks == first):
        mine = rows[own[a]:own[a + 1]]
        starts, ends = at[v[mine]], at[v[mine] + 1]
        met = ranges(starts, ends)
        b = others[met]
        enough = np.bincount(b, minlength=len(ids)) >= min_common
        if first == last:
            enough[:a + 1] = False
        if not enough.any():
            continue
        shared = enough[b]
        b, xa, xb = b[shared], np.repeat(x[mine], ends - starts)[shared], ys[met[shared]]
        sums = [np.bincount(b, weights, len(ids))[enough] for weights in (None, xa * xb, xa * xa, xb * xb)]
        found.append([np.full(len(sums[0]), a), np.flatnonzero(enough), *sums])
    a, b, n, sxy, saa, sbb = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 6
    norm = np.sqrt(saa * sbb)
    defined = norm > 0
    a, b = ids[a[defined]], ids[b[defined]]
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b), "score": sxy[defined] / norm[defined], "n_common": n[defined].astype(np.int64)})


def dealt_to_blocks(batch: pa.RecordBatch, n_blocks: int) -> Iterator[pa.RecordBatch]:
    """The rows of entities (e, block, vs, xs) for each other block, with those of their vias that the other block has too.

    ``has`` holds the blocks of a via as bits, in columns of 64 blocks.
    """
    e, block = batch["e"], batch["block"].to_numpy()
    row = np.repeat(np.arange(len(e)), np.diff(batch["vs"].offsets.to_numpy()))
    vs, xs = (batch[c].flatten().to_numpy() for c in ("vs", "xs"))
    has = [batch[f"has{i}"].flatten().to_numpy() for i in range(-(-n_blocks // 64))]
    for other in range(n_blocks):
        kept = np.flatnonzero(has[other // 64] >> (other % 64) & 1)
        sizes = np.bincount(row[kept], minlength=len(e))
        rows = np.flatnonzero(sizes)
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes[rows])]), pa.int32())
        own = block[rows]
        yield pa.RecordBatch.from_pydict({
            "e": e.take(pa.array(rows)), "block": own, "i": np.minimum(own, other).astype(np.int32), "j": np.maximum(own, other).astype(np.int32),
            "vs": pa.ListArray.from_arrays(offsets, pa.array(vs[kept])), "xs": pa.ListArray.from_arrays(offsets, pa.array(xs[kept])),
        })


def all_pairs_cosine(matrix: DataFrame, entity: str, via: str, value: str, min_common: int = 20,
                     block_rows: int = 100_000, block_values: int = 3_000_000) -> DataFrame:
    """Cosine similarity of every pair of entities sharing at least ``min_common`` vias.

    Exact, with no cap on partners.  Entities are hashed into blocks of about ``block_rows`` entities or ``block_values`` values at most, 6 at
    least, and every two blocks are compared in one task.  Pairs are counted there, so only those that share enough vias leave it.  A value is sent
    to the blocks that have its via, so a via of few entities costs no more when there are more blocks.  An entity travels as a few rows of up to 100,000 values.

    Columns: entity_a < entity_b as ``a``/``b``, score, n_common.
    """
    spark = matrix.sparkSession
    m = matrix.select(F.col(entity).alias("e"), F.col(via).alias("v"), F.col(value).cast("double").alias("x")).dropna(subset=["e", "v"])
    m = spark.read.parquet(write_table(m, work_path(spark, "values")))
    sizes = m.groupBy("e").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_common).checkpoint(eager=True)
    parts = F.ceil(F.col("n") / 100_000)
    n_rows, n_values = sizes.agg(F.coalesce(F.sum(parts), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_blocks = max(6, n_rows // block_rows + 1, n_values // block_values + 1)
    block = F.pmod(F.xxhash64("e"), F.lit(n_blocks)).cast("int")
    kept = m.join(sizes, "e").select("e", "v", "x", F.pmod(F.xxhash64("v"), parts).alias("part"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), block % 64)
    has = [f"has{i}" for i in range(-(-n_blocks // 64))]
    blocks = kept.groupBy("v").agg(*(F.bit_or(F.when(F.floor(block / 64) == i, bit).otherwise(F.lit(0).cast("long"))).alias(h) for i, h in enumerate(has)))
    packed = kept.join(blocks, "v").groupBy("e", "part").agg(F.collect_list(F.struct("v", "x", *has)).alias("vx"))
    packed = packed.select("e", block.alias("block"), F.col("vx.v").alias("vs"), F.col("vx.x").alias("xs"), *(F.col(f"vx.{h}").alias(h) for h in has))

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from dealt_to_blocks(batch, n_blocks)

    types = dict(m.dtypes)
    cells = packed.mapInArrow(dealt, f"e {types['e']}, block int, i int, j int, vs array<{types['v']}>, xs array<double>")
    cells = cells.repartition(min(2 * n_blocks * n_blocks, 400), "i", "j")
    return cells.groupBy("i", "j").applyInArrow(lambda table: compare_blocks(table, min_common), "a long, b long, score double, n_common long")
