"""Programs that start from raw text files instead of tables.

The ``read_*`` functions turn the files into typed frames that have the tables' columns, so every
analysis of ``ratings``, ``news``, ``power`` and ``articles`` runs on them.  The other functions
are whole programs: they read the files, write their result and return it as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.operators.aggregate import describe_columns
from sparkmine.plans.news import series_columns
from sparkmine.plans.power import MAIN_MEASURES, parse_measures
from sparkmine.plans.ratings import with_rating_value
from sparkmine.sources.sinks import write_csv, write_table
from sparkmine.sources.tables import SCHEMAS
from sparkmine.sources.text import read_delimited, read_file_family, read_multichar_delimited, read_multiline_csv

SERIES_FILES = "{platform}_{topic}.csv"
METER_FILES = "{meter_id}.txt"


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns as the types of ``schema``; text that does not read as such is NULL."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema], *[c for c in df.columns if c not in schema.names])


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per value of ``key``; of repeated ones the least."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.min(F.struct(*others)).alias("_row")).select(key, "_row.*")


# ---------------------------------------------------------------- ratings


def read_rating_files(spark: SparkSession, movies: str, ratings: str, users: str,
                      broken_ratings: Observation | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Files of "::"-separated lines as the frames ``movies``, ``ratings`` and ``raters``, and (table, line) of all
    lines with a wrong number of fields.

    ``broken_ratings`` gets the number of such lines of ratings, as "lines", when the frame ``ratings`` is first used.
    """
    frames, malformed = {}, []
    for name, path in (("movies", movies), ("ratings", ratings), ("raters", users)):
        lines = read_multichar_delimited(spark, path, SCHEMAS[name].names, malformed="_line")
        counted = lines.observe(broken_ratings, F.count("_line").alias("lines")) if broken_ratings and name == "ratings" else lines
        frames[name] = typed(counted.filter(F.col("_line").isNull()).drop("_line"), SCHEMAS[name])
        malformed.append(lines.filter(F.col("_line").isNotNull()).select(F.lit(name).alias("table"), F.col("_line").alias("line")))
    return frames, malformed[0].union(malformed[1]).union(malformed[2])


def rating_events(spark: SparkSession, movies: str, ratings: str, users: str, out_dir: str) -> DataFrame:
    """Every ratings line with its user's and its movie's attributes, from "::" files.

    Writes the table ``rating_events`` and, set apart, ``malformed_lines``.  Lines of unknown users or movies stay,
    with NULL attributes.  The ratings are read a second time only if some of their lines must be set apart.
    """
    broken_ratings = Observation()
    frames, malformed = read_rating_files(spark, movies, ratings, users, broken_ratings)
    rated = with_rating_value(frames["ratings"]).select("user_id", "movie_id", F.col("rating_value").alias("rating"), "ts")
    joined = rated.join(one_per_key(frames["raters"], "user_id"), "user_id", "left").join(one_per_key(frames["movies"], "movie_id"), "movie_id", "left")
    columns = ["user_id", "movie_id", "rating", "ts", "gender", "age", "occupation", "zipcode", "title", "genres"]
    events = spark.read.parquet(write_table(joined.select(*columns), f"{out_dir}/rating_events"))
    # without any event there may be no count, since Spark drops an empty side of a join together with what it observed
    if not events.isEmpty() and not broken_ratings.get["lines"]:
        malformed = malformed.filter(F.col("table") != "ratings")
    write_table(malformed, f"{out_dir}/malformed_lines")
    return events


# ---------------------------------------------------------------- news


def read_news_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``news.csv`` and all files named platform_topic.csv in a folder, as the frames ``news`` and ``popularity``.

    Values may be quoted, span lines and hold doubled quotes.  Every file's header is checked.
    """
    news = read_multiline_csv(spark, f"{folder}/news.csv", SCHEMAS["news"].names, escape='"')

    def read_series(spark: SparkSession, path: list[str]) -> DataFrame:
        return read_delimited(spark, path, columns=read_delimited(spark, path).columns)

    series = read_file_family(spark, folder, SERIES_FILES, read_series)
    slices = series_columns(series)
    cells = [F.col(c).try_cast("int").alias(c) for c in slices]
    return typed(news, SCHEMAS["news"]), series.select(F.col("idlink").try_cast("bigint").alias("idlink"), "platform", "topic", *cells)


def news_series(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Each popularity series of the files in ``folder`` as one array, with its news item's title, headline, source and date.

    Writes the table ``news_series``.  Series without an item stay, with NULL attributes.
    """
    news, popularity = read_news_files(spark, folder)
    series = popularity.select("idlink", "platform", "topic", F.array(*series_columns(popularity)).alias("series"))
    items = one_per_key(news.select("idlink", "title", "headline", "source", "publish_date"), "idlink")
    return spark.read.parquet(write_table(series.join(items, "idlink", "left"), f"{out_dir}/news_series"))


# ---------------------------------------------------------------- meter readings


def read_meter_files(spark: SparkSession, folder: str) -> DataFrame:
    """The readings in all files of a folder, one ";"-separated file with a header per meter, named by its number."""
    columns = [c for c in SCHEMAS["power_readings"].names if c != "meter_id"]

    def read_readings(spark: SparkSession, path: list[str]) -> DataFrame:
        return read_delimited(spark, path, ";", columns)

    return typed(read_file_family(spark, folder, METER_FILES, read_readings), SCHEMAS["power_readings"])


def meter_profiles(spark: SparkSession, folder: str, out_dir: str, measures: list[str] = MAIN_MEASURES) -> DataFrame:
    """Count, mean, deviation and range of each measure in each meter's file, a missing value counting as 0.

    Writes the table ``meter_profiles``, replacing an older one.
    """
    filled = parse_measures(read_meter_files(spark, folder), measures, fill=0.0)
    return spark.read.parquet(write_table(describe_columns(filled, measures, by=("meter_id",)), f"{out_dir}/meter_profiles"))


# ---------------------------------------------------------------- articles


def export_articles(spark: SparkSession, articles: DataFrame, path: str) -> DataFrame:
    """Writes the articles as CSV to a path that must not exist yet, and reads them back from there.

    Texts come back unchanged; empty ones are NULL.
    """
    names = SCHEMAS["articles"].names
    write_csv(articles.select(*names), path, quoteAll=True, escape='"')
    return read_multiline_csv(spark, path, names, escape='"')
