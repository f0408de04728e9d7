"""Sorting, top-k and dense global indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.session import checkpoint_root


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed take-ordered (each task keeps
    its own top k), so only k rows per task reach the final merge; the rank is
    then numbered over those k rows alone.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with a 1-based rank.

    Spark plans a row_number filter as a group limit that runs before the
    shuffle, so a hot group ships at most k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def sort_in_parts(df: DataFrame, order: list[Column], parts: int) -> DataFrame:
    """All rows in ``order``, as orderBy() gives them, but sorted by as many tasks as asked for."""
    return df.repartitionByRange(parts, *order).sortWithinPartitions(*order)


def dense_index(df: DataFrame, order: list[Column], name: str = "index") -> DataFrame:
    """Number all rows 0..n-1 in ``order`` without a single-partition window.

    The frame is range-sorted across partitions; each row's index is the sum
    of the sizes of the partitions before its own plus its position inside
    its partition.  The sorted frame is checkpointed first so both uses see
    the same partitioning; only one count per partition is gathered.
    """
    checkpoint_root(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    pos = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + pos).cast("long"))
        .drop("_pid", "_mono", "_off")
    )


def index_labels(df: DataFrame, col: str, name: str = "label_index") -> DataFrame:
    """0-based index of a column's values by descending frequency, ties in string order.

    Distinct labels with their counts: (col, name, n_rows).  Works for any
    number of labels, since the ranking is a distributed dense index.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    indexed = dense_index(counts, [F.col("n_rows").desc(), F.col(col).cast("string").asc()], name)
    return indexed.select(col, name, "n_rows")
