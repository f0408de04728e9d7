"""Shared pieces of the streaming jobs: a file-stream reader, a runner and
the change log that holds their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkmine.sources.change_log import add_changes


def _is_directory(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def read_table_stream(spark: SparkSession, base_dir: str, name: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` under ``base_dir`` as a file stream with a declared schema.

    A table stored as a folder of files is streamed folder-wide, new files
    becoming new micro-batches in arrival order; a table stored as one file
    is streamed from its folder with a file-name filter.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def log_changes(stream: DataFrame, table_root: str, checkpoint: str):
    """Start a query that adds the rows changed by each micro-batch to the change log at ``table_root``.

    A batch replayed after a stop is logged once more under the same number, and readers see it once.
    """

    def log(batch: DataFrame, batch_id: int) -> None:
        add_changes(batch, table_root, batch_id)

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(log)
    return writer.trigger(availableNow=True).start()


def run_until_caught_up(query) -> None:
    """Wait for an available-now query to process everything it had at start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
