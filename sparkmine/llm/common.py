"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.session import checkpoint_root, work_path


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like saved(), for large tables: as Parquet files, which keep no order but are small and quick to read."""
    path = work_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of an id written as text, modulo ``modulus``: a split that is the same in every run."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def text_batches(batches: Iterable[pa.RecordBatch], max_chars: int = 4_000_000) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Record batches cut so that the ``text`` column of each holds about ``max_chars`` characters,
    with that column as Python strings (null: empty).  One longer text makes a batch of its own."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("text"))
        start, chars, texts = 0, 0, []
        for row, text in enumerate(column):
            text = text.as_py() or ""
            if texts and chars + len(text) > max_chars:
                yield batch.slice(start, row - start), texts
                start, chars, texts = row, 0, []
            texts.append(text)
            chars += len(text)
        if texts:
            yield batch.slice(start), texts
