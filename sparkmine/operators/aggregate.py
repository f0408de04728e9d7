"""Grouped summaries: means, counts, ratios, shares and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mean_by(df: DataFrame, keys: list[str], value: str, avg_name: str = "avg_rating",
            count_name: str = "n_ratings", ordered: bool = True) -> DataFrame:
    """Mean and count of the non-NULL ``value`` per group, highest mean first when ``ordered``.

    Groups whose values are all NULL keep a row with a NULL mean and count 0.
    Outputs that are only stored as tables skip the global sort.
    """
    out = df.groupBy(*keys).agg(F.avg(value).alias(avg_name), F.count(value).alias(count_name))
    if not ordered:
        return out
    return out.orderBy(F.col(avg_name).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys])


def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per group; NULL keys form groups of their own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_distinct(df: DataFrame, col: str, name: str) -> DataFrame:
    """One row: the exact number of distinct non-NULL values of ``col``."""
    return df.agg(F.count_distinct(col).alias(name))


def count_per_distinct_key(df: DataFrame, key: str, count_name: str = "n", ratio_name: str = "ratio") -> DataFrame:
    """Rows per key value divided by the number of distinct non-NULL key values.

    The NULL key gets a row but is not in the divisor; with no non-NULL key
    the ratio is NULL.  The divisor is one number, fetched by a small
    aggregation job and inlined as a literal, so no join is needed.
    """
    n_keys = df.agg(F.count_distinct(key).alias("_n")).first()["_n"]
    counts = count_by(df, [key], count_name)
    divisor = F.lit(float(n_keys)) if n_keys else F.lit(None).cast("double")
    return counts.withColumn(ratio_name, F.col(count_name).cast("double") / divisor)


def share_within_group(df: DataFrame, group: str, member: str, name: str = "share") -> DataFrame:
    """Each member's fraction of its group's rows; NULL groups drop out, NULL members stay.

    Counts are aggregated map-side first; group totals are a second
    aggregate joined back on the group, so no task ever holds a whole group.
    """
    counts = count_by(df.filter(F.col(group).isNotNull()), [group, member], "_n")
    totals = counts.groupBy(group).agg(F.sum("_n").alias("_total"))
    return counts.join(totals, group).select(group, member, (F.col("_n") / F.col("_total")).alias(name))


def counts_with_group_totals(df: DataFrame, group: str, member: str) -> DataFrame:
    """Rows per (group, member) with the group's total alongside; NULLs are groups."""
    pair = count_by(df, [group, member], "n_articles")
    totals = count_by(df, [group], "n_date_articles")
    return pair.join(totals, pair[group].eqNullSafe(totals[group]), "inner").select(
        pair[group], pair[member], "n_articles", "n_date_articles"
    )


def describe_columns(df: DataFrame, cols: list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column, one row per column and value of ``by``.

    One aggregation pass computes all statistics for all columns; the result
    is reshaped from one wide row to one row per column.
    """
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"), F.min(c).cast("double").alias(f"{c}__min"),
            F.max(c).cast("double").alias(f"{c}__max"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column"), F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ])
    return wide.select(*by, F.inline(rows))
