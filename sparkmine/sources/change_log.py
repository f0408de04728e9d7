"""Keyed tables as logs of changes: every write adds a folder of rows, and readers take the newest row of each key."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def add_changes(rows: DataFrame, log_root: str, number: int) -> None:
    """Add changed rows as batch ``number``; higher numbers are newer.

    Every write has a folder of its own, so one that stops half-way harms nothing.  A batch may be written once
    more under its number: readers take one complete folder of each number.
    """
    rows.withColumn("_batch", F.lit(number).cast("long")).write.parquet(f"{log_root}/{number:012d}-{uuid.uuid4().hex[:12]}")


def complete_batches(spark: SparkSession, log_root: str) -> list[str]:
    """One completely written folder of each batch, oldest first; none if the log does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    root = path(log_root)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    names = sorted(status.getPath().getName() for status in files.listStatus(root) if status.isDirectory())
    complete = {name.split("-")[0]: f"{log_root}/{name}" for name in names if files.exists(path(f"{log_root}/{name}/_SUCCESS"))}
    return list(complete.values())


def read_changes(spark: SparkSession, log_root: str, schema: str | StructType) -> DataFrame:
    """All rows of a change log with their ``_batch``; an empty frame of ``schema`` when nothing was written yet."""
    folders = complete_batches(spark, log_root)
    if not folders:
        return spark.createDataFrame([], schema).withColumn("_batch", F.lit(0).cast("long"))
    return spark.read.parquet(*folders)


def newest_rows(spark: SparkSession, log_root: str, key: list[str], schema: str | StructType) -> DataFrame:
    """The newest row of every key in a change log.  NULL is a key like any other."""
    changes = read_changes(spark, log_root, schema)
    values = F.struct(*(c for c in changes.columns if c not in (*key, "_batch")))
    return changes.groupBy(*key).agg(F.max_by(values, "_batch").alias("newest")).select(*key, "newest.*")
