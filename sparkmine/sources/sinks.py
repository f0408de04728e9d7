"""Writers: tables, bucketed tables, accepted rows with their quarantine, CSV folders,
headerless feature rows, labelled matrices and text reports.

No writer touches what is there: a target that exists already is an error.  Writers return the path
they wrote so callers can read the output back lazily, unless they say otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a Parquet table."""
    df.write.parquet(path, partitionBy=partition_by)
    return path


def write_with_quarantine(accepted: DataFrame, rejected: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted rows to ``out_dir/rows`` and rejected ones to ``out_dir/quarantine``; returns the accepted rows, read back."""
    write_table(rejected, f"{out_dir}/quarantine")
    return accepted.sparkSession.read.parquet(write_table(accepted, f"{out_dir}/rows"))


def write_bucketed(df: DataFrame, path: str, by: str, buckets: int, table: str) -> DataFrame:
    """Write ``df`` to ``path`` as the catalog's ``table``, hashed into buckets by one column; returns the table.

    Joins and groupings by that column then need no shuffle.  For one file a bucket, partition ``df`` by the same column and number.
    """
    df.write.bucketBy(buckets, by).sortBy(by).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def write_csv(df: DataFrame, path: str, header: bool = True, **options) -> str:
    """Write a CSV folder with a header; values keep their leading and trailing white space.

    ``options`` are Spark's for CSV.
    """
    keep = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.options(header=header, **keep, **options).csv(path)
    return path


def write_feature_rows(df: DataFrame, cols: list[str], path: str, order_by: list[Column]) -> str:
    """Headerless comma-separated numbers, one line per row in ``order_by`` order.

    The sort is a distributed range sort; part files follow the global order.
    """
    df.orderBy(*order_by).select(*cols).write.option("header", False).csv(path)
    return path


def write_text(lines: DataFrame, path: str, column: str = "line", partition_by: list[str] | None = None) -> str:
    """Write one line per row as text, in a folder for each value of ``partition_by``."""
    by = partition_by or []
    lines.select(column, *by).write.partitionBy(*by).text(path)
    return path


def write_signatures(signatures: DataFrame, path: str) -> str:
    """Write MinHash signatures in long form: (hash_index, doc_id, value) as CSV."""
    long = signatures.select(F.posexplode("signature").alias("hash_index", "value"), "doc_id")
    return write_csv(long.select("hash_index", "doc_id", "value"), path)


def read_signatures(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, signature) from the long form that write_signatures() writes."""
    long = spark.read.option("header", True).schema("hash_index int, doc_id long, value long").csv(path)
    placed = long.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("hash_index", "value"))).alias("placed"))
    return placed.select("doc_id", F.col("placed.value").alias("signature"))


def csv_field(c: Column) -> Column:
    """A value as one CSV field: quoted, with doubled quotes, when it holds a comma, quote or line end."""
    s = c.cast("string")
    return F.when(s == "", F.lit('""')).when(s.rlike('[",\r\n]'), F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(s)


def matrix_lines(cells: DataFrame, labels: DataFrame, group: list[str]) -> DataFrame:
    """Lines of square labelled matrices, one matrix per ``group`` value.

    ``labels`` has (group..., rank, word); ``cells`` has (group..., word_a,
    word_b, count).  Line 0 is the header: an empty corner cell, then the
    labels in rank order; line r is label r followed by its row of counts,
    zeros written.  A matrix is as wide as its vocabulary, which is bounded
    by the vocabulary size, so one row's cells are gathered in one row.
    """
    ordered = labels.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("_l"))
    ordered = ordered.select(*group, F.transform("_l", lambda x: x["word"]).alias("_labels"))
    rows = cells.groupBy(*group, "word_a").agg(F.map_from_entries(F.collect_list(F.struct("word_b", "count"))).alias("_m"))
    row_cells = labels.alias("l").join(ordered.alias("o"), group).join(
        rows.alias("r"), [F.col(f"l.{g}").eqNullSafe(F.col(f"r.{g}")) for g in group] + [F.col("l.word") == F.col("r.word_a")],
        "left",
    )
    values = F.transform(F.col("o._labels"), lambda b: F.coalesce(F.col("r._m")[b], F.lit(0)).cast("string"))
    data = row_cells.select(
        *[F.col(f"l.{g}").alias(g) for g in group], F.col("l.rank").cast("int").alias("line_no"),
        F.concat_ws(",", csv_field(F.col("l.word")), F.array_join(values, ",")).alias("line"),
    )
    header = ordered.select(
        *group, F.lit(0).alias("line_no"),
        F.concat(F.lit(","), F.array_join(F.transform("_labels", csv_field), ",")).alias("line"),
    )
    return header.unionByName(data)


def write_matrices(lines: DataFrame, path: str, name: Column) -> str:
    """Write each matrix as its own CSV text file under ``path/matrix=<name>``, lines in order."""
    (
        lines.withColumn("matrix", name)
        .repartition("matrix")
        .sortWithinPartitions("matrix", "line_no")
        .select("matrix", "line")
        .write.partitionBy("matrix").text(path)
    )
    return path


def output_counts(spark: SparkSession, outputs: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per output with its row count, as a lazy union of counts of the written data."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("output"), "n_rows") for name, df in outputs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
