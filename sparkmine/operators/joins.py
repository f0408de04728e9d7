"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_dimension(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner join of a fact table to a dimension on one key; orphan facts drop out."""
    return fact.join(dim, key, "inner")
