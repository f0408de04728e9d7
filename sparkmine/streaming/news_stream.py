"""Streaming title word counts per topic, kept as a log of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.text import space_tokens
from sparkmine.session import work_path
from sparkmine.sources.tables import SCHEMAS
from sparkmine.sources.change_log import newest_rows
from sparkmine.streaming.common import log_changes, read_table_stream, run_until_caught_up


def topic_word_counts(stream: DataFrame) -> DataFrame:
    """Per (topic, title token): occurrences, as a streaming aggregate; NULL topic is a group."""
    words = stream.select("topic", F.explode(space_tokens("title")).alias("word"))
    return words.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("count"))


def run_news_topic_words_stream(spark: SparkSession, base_dir: str, out_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_table_stream(spark, base_dir, "news", SCHEMAS["news"], max_files_per_trigger)
    table = f"{out_dir}/topic_words"
    run_until_caught_up(log_changes(topic_word_counts(stream), table, f"{out_dir}/_checkpoint"))
    return newest_rows(spark, table, ["topic", "word"], "topic string, word string, count long")


def news_topic_words_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title token counts per topic, maintained from news items read as a stream."""
    return run_news_topic_words_stream(spark, base_dir, work_path(spark, "news_topic_words_stream"))
