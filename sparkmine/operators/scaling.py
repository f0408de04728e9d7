"""Min-max scaling and pairwise Pearson correlation of numeric columns and of long feature vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_ranges(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """(min, max) of each column, from one aggregation job; 2 numbers per column reach the driver."""
    row = df.agg(*[f(c).alias(f"{c}__{f.__name__}") for c in cols for f in (F.min, F.max)]).first()
    return {c: (row[f"{c}__min"], row[f"{c}__max"]) for c in cols}


def min_max_scale(df: DataFrame, cols: list[str], keep: list[str], prefix: str = "scaled_",
                  ranges: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """(x − min) / (max − min) per column over the whole frame; 0.5 for a constant column.

    The ranges are fetched once as scalars and inlined as literals, so the
    scaling itself is a narrow projection with no join and no shuffle.
    """
    ranges = ranges or column_ranges(df, cols)
    out = []
    for c in cols:
        lo, hi = ranges[c]
        if lo is None:
            scaled = F.lit(None).cast("double")
        elif hi == lo:
            scaled = F.when(F.col(c).isNotNull(), F.lit(0.5))
        else:
            scaled = (F.col(c) - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
        out.append(scaled.alias(f"{prefix}{c}"))
    return df.select(*keep, *out)


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, over rows where both are non-NULL.

    One aggregation pass computes every pair.  Columns: column_a, column_b,
    pearson (NULL with fewer than 2 rows or zero variance; 1.0 on a defined
    diagonal), n_rows.
    """
    aggs, cells = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
            key = f"{i}_{j}"
            aggs += [
                F.covar_pop(x, y).alias(f"cov_{key}"), F.var_pop(x).alias(f"vx_{key}"),
                F.var_pop(y).alias(f"vy_{key}"), F.count(x).alias(f"n_{key}"),
            ]
    wide = df.agg(*aggs)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"{min(i, j)}_{max(i, j)}"
            n, vx, vy, cov = (F.col(f"{p}_{key}") for p in ("n", "vx", "vy", "cov"))
            defined = (n >= 2) & (vx > 0) & (vy > 0)
            value = F.lit(1.0) if i == j else F.try_divide(cov, F.sqrt(vx * vy))
            cells.append(F.struct(
                F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                F.when(defined, value).alias("pearson"), n.alias("n_rows"),
            ))
    return wide.select(F.inline(F.array(*cells)))


#: Sums over rows that have both of two features x and y, from which their correlation follows.
PAIR_SUMS = ["n", "x", "y", "xx", "yy", "xy"]


def pair_sums(x: np.ndarray) -> np.ndarray:
    """PAIR_SUMS of every two columns a < b of ``x``, where NaN is a missing value; products of whole matrices."""
    has = ~np.isnan(x)
    x, has = np.where(has, x, 0.0), has.astype(float)
    sums, squares = x.T @ has, (x * x).T @ has
    a, b = np.triu_indices(x.shape[1], 1)
    return np.stack([(has.T @ has)[a, b], sums[a, b], sums[b, a], squares[a, b], squares[b, a], (x.T @ x)[a, b]])


def feature_correlation(df: DataFrame, features: str, by: str) -> DataFrame:
    """Pearson correlation of every two elements of an array column, within each value of ``by``.

    Rows in which either element is NULL or NaN do not count for a pair.  Columns: ``by``, a < b (places in the
    array, from 0), pearson (NULL with fewer than 2 rows or where one element is constant over them), n_rows.
    All arrays must have the same length; NULL arrays are left out.

    Each task multiplies blocks of rows and passes on sums, so no pair of values becomes a row.  Values
    are taken relative to the rounded mean of their element, which keeps large values that vary little exact.
    """
    rows = df.select(by, F.col(features).cast("array<double>").alias("_x")).filter(F.col("_x").isNotNull())
    means = rows.select(F.posexplode("_x").alias("at", "x")).groupBy("at").agg(F.round(F.avg(F.nanvl("x", F.lit(None).cast("double")))).alias("mean"))
    base = np.nan_to_num(np.array([r.mean for r in means.orderBy("at").collect()], float), posinf=0.0, neginf=0.0)
    a, b = np.triu_indices(len(base), 1)

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).dictionary_encode(null_encoding="encode")
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1) - base
            codes = keys.indices.to_numpy()
            for key in np.unique(codes):
                key_column = keys.dictionary.take(pa.array(np.full(len(a), key)))
                yield pa.RecordBatch.from_arrays([key_column, *map(pa.array, (a, b, *pair_sums(x[codes == key])))], [by, "a", "b", *PAIR_SUMS])

    key_type = df.schema[by].dataType.simpleString()
    parts = rows.mapInArrow(summed, f"`{by}` {key_type}, a long, b long, " + ", ".join(f"{c} double" for c in PAIR_SUMS))
    n, x, y, xx, yy, xy = map(F.col, PAIR_SUMS)
    total = parts.groupBy(by, "a", "b").agg(*[F.sum(c).alias(c) for c in PAIR_SUMS])
    # what is left of rounding counts as no variance
    vx, vy = (F.when(n * squares - total_ * total_ > 1e-12 * n * squares, n * squares - total_ * total_) for squares, total_ in ((xx, x), (yy, y)))
    pearson = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (n * xy - x * y) / F.sqrt(vx) / F.sqrt(vy)))
    return total.select(by, F.col("a").cast("int"), F.col("b").cast("int"), F.when(vx.isNotNull() & vy.isNotNull(), pearson).alias("pearson"), n.cast("bigint").alias("n_rows"))
