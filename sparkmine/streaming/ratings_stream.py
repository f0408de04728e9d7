"""Streaming rating statistics: a running mean per movie and counts per day.

Both keep their aggregates in Spark's state store (one row per movie, or per
day and movie), emit changed rows each micro-batch, and log them; the
newest row of each key is the result.  No watermark is set: a row is counted into its day however
late it arrives, and the state stays bounded by movies × days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.parse import as_number
from sparkmine.session import work_path
from sparkmine.sources.tables import SCHEMAS
from sparkmine.sources.change_log import newest_rows
from sparkmine.streaming.common import log_changes, read_table_stream, run_until_caught_up


def movie_means(stream: DataFrame) -> DataFrame:
    """Per movie: sum and count of valid ratings, as a streaming aggregate."""
    valid = stream.select("movie_id", as_number("rating").alias("v")).filter(F.col("v").isNotNull())
    return valid.groupBy("movie_id").agg(F.sum("v").alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings"))


def run_movie_avg_rating_stream(spark: SparkSession, base_dir: str, out_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_table_stream(spark, base_dir, "ratings", SCHEMAS["ratings"], max_files_per_trigger)
    table = f"{out_dir}/movie_means"
    run_until_caught_up(log_changes(movie_means(stream), table, f"{out_dir}/_checkpoint"))
    res = newest_rows(spark, table, ["movie_id"], "movie_id long, rating_sum double, n_ratings long")
    return res.select("movie_id", (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"), "n_ratings")


def movie_avg_rating_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running mean rating per movie, kept up to date from ratings read as a stream."""
    return run_movie_avg_rating_stream(spark, base_dir, work_path(spark, "movie_avg_rating_stream"))


def day_movie_counts(stream: DataFrame) -> DataFrame:
    """Per UTC day of ts and movie: rows, valid ratings and their sum, as a streaming aggregate."""
    v = as_number("rating")
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int"))
    return stream.select(day.alias("day"), "movie_id", v.alias("v")).groupBy("day", "movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("v").alias("n_valid"), F.sum("v").alias("rating_sum")
    )


def run_daily_ratings_stream(spark: SparkSession, base_dir: str, out_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_table_stream(spark, base_dir, "ratings", SCHEMAS["ratings"], max_files_per_trigger)
    table = f"{out_dir}/day_movie"
    run_until_caught_up(log_changes(day_movie_counts(stream), table, f"{out_dir}/_checkpoint"))
    cells = newest_rows(spark, table, ["day", "movie_id"], "day date, movie_id long, n_rows long, n_valid long, rating_sum double")
    return cells.groupBy("day").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.sum("n_valid").cast("long").alias("n_valid"),
        F.try_divide(F.sum("rating_sum"), F.sum("n_valid")).alias("avg_rating"),
        F.count(F.lit(1)).alias("n_movies"),
    )


def daily_ratings_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings per calendar day of rating time, from the ratings read as a stream with late arrivals."""
    return run_daily_ratings_stream(spark, base_dir, work_path(spark, "daily_ratings_stream"))
