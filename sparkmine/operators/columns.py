"""Column-level steps: lenient casts, NULL filling, key splits and feature assembly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.parse import as_number


def project(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
            rename: dict[str, str] | None = None) -> DataFrame:
    """Select, drop and rename columns in one step."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    return out.withColumnsRenamed(rename) if rename else out


def cast_columns(df: DataFrame, cols: list[str], dtype: str = "double") -> DataFrame:
    """Lenient cast of text columns to double or int; text that is not a number becomes NULL."""
    if dtype not in ("double", "int", "long"):
        raise ValueError("dtype must be double, int or long")
    exprs = {}
    for c in cols:
        v = as_number(c)
        exprs[c] = v if dtype == "double" else F.when(v == F.floor(v), v).try_cast(dtype)
    return df.withColumns(exprs)


def fill_nulls(df: DataFrame, cols: list[str], value: float = 0.0) -> DataFrame:
    """Replace NULL (and NaN in floating columns) by ``value`` in the given columns."""
    return df.fillna(value, cols)


def split_by_key(df: DataFrame, key: str, target) -> tuple[DataFrame, DataFrame]:
    """The rows whose key equals ``target`` and all others; NULL keys are in neither."""
    return df.filter(F.col(key) == F.lit(target)), df.filter(F.col(key) != F.lit(target))


def assemble_features(df: DataFrame, cols: list[str], name: str = "features") -> DataFrame:
    """Pack numeric columns into one array<double> column (NULLs kept as NULL elements)."""
    return df.withColumn(name, F.array(*[F.col(c).cast("double") for c in cols]))
