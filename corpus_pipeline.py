"""A cleaning pipeline for training text: from the table ``documents`` to packed sequences.

Each stage takes what the one before kept, as (spark, docs, base_dir), and returns
a table that is written as Parquet and read again for the next.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.decontaminate import find_contamination
from sparkmine.llm.language import UNDETERMINED, identify_languages, learn_languages
from sparkmine.llm.lines import drop_repeated_lines
from sparkmine.llm.packing import pack_documents
from sparkmine.llm.simhash import near_duplicates
from sparkmine.llm.tokens import default_tokenizer
from sparkmine.session import work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told: null texts and texts without a letter."""
    return identify_languages(docs, learn_languages(docs)).filter(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops repeated lines, and documents of which nothing else is left."""
    cleaned = drop_repeated_lines(docs).filter(F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near-duplicates."""
    first = near_duplicates(docs, shingle_words=4, radius=4).filter(F.col("doc_id") == F.col("component_id"))
    return docs.join(first.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the table ``benchmark``."""
    found = find_contamination(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The result of all stages on the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, f"pipeline-{name}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
