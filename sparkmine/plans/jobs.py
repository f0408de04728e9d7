"""Whole programs: read the raw tables, run a family of analyses, write every
output, and report one row per output with its row count.

Each job takes its input and an output folder.  An output that exists already is
an error, never overwritten, so a rerun after a stop takes a new folder.  The returned
report reads the written outputs back lazily.  The ``*_query`` functions run
a job on the tables of one folder, writing under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.parse import day_month_year_time
from sparkmine.operators.aggregate import (
    count_per_distinct_key,
    describe_columns,
    mean_by,
    share_within_group,
)
from sparkmine.operators.ranking import dense_index
from sparkmine.operators.scaling import min_max_scale
from sparkmine.operators.joins import join_dimension
from sparkmine.operators.minhash import (
    FIVE_HASH_COEFFICIENTS,
    lsh_buckets,
    minhash_signatures,
    shingle_sets,
    signature_bands,
)
from sparkmine.operators.words import keyword_filter, word_count, word_count_by
from sparkmine.plans import articles as A
from sparkmine.plans import news as N
from sparkmine.plans import power as P
from sparkmine.plans import ratings as R
from sparkmine.plans import wire as W
from sparkmine.session import work_path
from sparkmine.sources.sinks import (
    matrix_lines,
    output_counts,
    read_signatures,
    write_csv,
    write_feature_rows,
    write_matrices,
    write_signatures,
    write_table,
    write_text,
)
from sparkmine.sources.tables import read_table
from sparkmine.sources.wire import documents, record_bodies


# ---------------------------------------------------------------- profiling


def power_profile(spark: SparkSession, readings: DataFrame, out_dir: str,
                  columns: list[str] = P.MAIN_MEASURES) -> DataFrame:
    """Fill missing measures with 0, write their summary table and the min-max scaled rows as headerless CSV."""
    filled = P.parse_measures(readings, columns, fill=0.0)
    summary = write_table(describe_columns(filled, columns), f"{out_dir}/summary")
    scaled = min_max_scale(filled, columns, keep=P.READING_KEY, prefix="")
    order = [F.col("meter_id"), day_month_year_time("reading_date", "reading_time"), "reading_date", "reading_time"]
    rows = write_feature_rows(scaled, columns, f"{out_dir}/scaled_rows", order)
    return output_counts(spark, [
        ("summary", spark.read.parquet(summary)),
        ("scaled_rows", spark.read.text(rows)),
    ])


def power_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profiling program over a table folder: summary and scaled feature rows."""
    return power_profile(spark, read_table(spark, base_dir, "power_readings"), work_path(spark, "power_profile"))


# ---------------------------------------------------------------- articles


def space_articles(spark: SparkSession, articles: DataFrame, out_dir: str) -> DataFrame:
    """Title word counts, word counts by date, daily ratios, author shares and the keyword filter, as CSV.

    Reports one row per output.
    """
    outputs = {
        "title_words": word_count(articles, "title"),
        "title_words_by_date": word_count_by(articles, "title", "date", "date").select(
            "word_title", "date", "count"
        ),
        "daily_ratio": count_per_distinct_key(articles, "date", "n_articles", "ratio"),
        "author_daily_share": share_within_group(articles, "date", "author", "share"),
        "space_filter": keyword_filter(articles, ["title", "postexcerpt"], A.KEYWORDS).select(
            "title", "postexcerpt"
        ),
    }
    written = []
    for name, df in outputs.items():
        path = write_csv(df, f"{out_dir}/{name}")
        written.append((name, spark.read.option("header", True).option("multiLine", True).csv(path)))
    return output_counts(spark, written)


def space_articles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The articles program over a table folder, each output written as CSV."""
    return space_articles(spark, read_table(spark, base_dir, "articles"), work_path(spark, "space_articles"))


# ---------------------------------------------------------------- news


def news_analysis(spark: SparkSession, news: DataFrame, popularity: DataFrame, out_dir: str) -> DataFrame:
    """Word counts, per-platform popularity rates, sentiment and top-word co-occurrence matrices."""
    written: list[tuple[str, DataFrame]] = []
    for field in N.FIELDS:
        for suffix, df in (
            ("", N.news_word_count(news, field)),
            ("_by_date", N.news_word_count_by_day(news, field)),
            ("_by_topic", N.news_word_count_by_topic(news, field)),
        ):
            name = f"news_{field}_word_count{suffix}"
            written.append((name, spark.read.parquet(write_table(df, f"{out_dir}/{name}"))))
    hourly = N.popularity_rate(popularity, 48, "per_hour")
    daily = N.popularity_rate(popularity, 2, "per_day")
    for platform in N.PLATFORMS:
        for name, df in ((f"{platform}_by_hour", hourly), (f"{platform}_by_day", daily)):
            path = write_csv(df.filter(F.col("platform") == platform), f"{out_dir}/{name}")
            written.append((name, spark.read.option("header", True).csv(path)))
    sentiment = news.filter(F.col("topic").isNotNull()).groupBy("topic").agg(
        F.sum("sentiment_title").alias("total_title_score"),
        F.sum("sentiment_headline").alias("total_headline_score"),
        F.avg("sentiment_title").alias("avg_title_score"),
        F.avg("sentiment_headline").alias("avg_headline_score"),
    )
    written.append(("sentiment", spark.read.parquet(write_table(sentiment, f"{out_dir}/sentiment"))))
    lines = sizes = None
    for field in N.FIELDS:
        vocab = N.topic_vocabulary(news, field)
        cells = N.topic_cooccurrence(news, field, vocab=vocab).withColumn("field", F.lit(field))
        labels = vocab.select("topic", F.lit(field).alias("field"), "rank", "word")
        part = matrix_lines(cells, labels, ["topic", "field"])
        lines = part if lines is None else lines.unionByName(part)
        size = labels.groupBy(F.concat_ws("_", "topic", "field").alias("output")).agg(F.count(F.lit(1)).alias("n_rows"))
        sizes = size if sizes is None else sizes.unionByName(size)
    write_matrices(lines, f"{out_dir}/matrices", F.concat_ws("_", "topic", "field"))
    return output_counts(spark, written).unionByName(sizes)


def news_analysis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The news program over a table folder."""
    return news_analysis(
        spark, read_table(spark, base_dir, "news"), read_table(spark, base_dir, "popularity"),
        work_path(spark, "news_analysis"),
    )


# ---------------------------------------------------------------- similar documents


def similar_documents(spark: SparkSession, files: DataFrame, out_dir: str, k: int = 1,
                      coefficients: list[tuple[int, int]] = FIVE_HASH_COEFFICIENTS) -> DataFrame:
    """SGML files to records, bodies, MinHash signatures, LSH buckets and the bucket report."""
    records = W.write_records(files, out_dir)
    bodies_path = write_table(record_bodies(records), f"{out_dir}/bodies")
    sigs = minhash_signatures(shingle_sets(documents(records), "doc_id", "body", k), coefficients)
    sig_path = write_signatures(sigs, f"{out_dir}/signatures")
    buckets = lsh_buckets(signature_bands(read_signatures(spark, sig_path), W.ROWS_PER_BAND))
    b_path = write_table(buckets, f"{out_dir}/buckets")
    report = write_text(W.bucket_report(spark.read.parquet(b_path)), f"{out_dir}/bucket_report")
    return output_counts(spark, [
        ("records", records),
        ("bodies", spark.read.parquet(bodies_path)),
        ("signatures", spark.read.option("header", True).csv(sig_path)),
        ("buckets", spark.read.parquet(b_path)),
        ("bucket_report", spark.read.text(report)),
        ("quarantine", spark.read.parquet(f"{out_dir}/quarantine")),
    ])


def similar_documents_from_folder(spark: SparkSession, folder: str, out_dir: str, k: int = 1,
                                  coefficients: list[tuple[int, int]] = FIVE_HASH_COEFFICIENTS) -> DataFrame:
    """The similar-documents program over a folder of SGML files; every file is read, those in subfolders too."""
    from sparkmine.sources.wire import read_wire_files

    return similar_documents(spark, read_wire_files(spark, folder), out_dir, k, coefficients)


def similar_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The similar-documents program over the files of a table folder, k = 1 and 5 hashes."""
    return similar_documents(spark, read_table(spark, base_dir, "wire_files"), work_path(spark, "similar_documents"))


# ---------------------------------------------------------------- ratings


def movie_ratings(spark: SparkSession, ratings: DataFrame, raters: DataFrame, movies: DataFrame, out_dir: str,
                  target_user: int = R.TARGET_USER, target_movie: int = R.TARGET_MOVIE) -> DataFrame:
    """Six rating averages and the 20 users and movies most similar to the targets, each written as a table."""
    rated = R.with_rating_value(ratings)
    _, bad = R.split_ratings(ratings)
    write_table(bad, f"{out_dir}/quarantine")
    with_users = join_dimension(R.dealt_by_user(rated), raters.select("user_id", "gender", "age", "occupation"), "user_id")
    with_movies = R.with_movie_columns(rated, movies.select("movie_id", "genres"))
    outputs = {
        "by_movie": mean_by(rated, ["movie_id"], "rating_value", ordered=False),
        "by_movie_gender": mean_by(with_users, ["movie_id", "gender"], "rating_value", ordered=False),
        "by_movie_age": mean_by(with_users, ["movie_id", "age"], "rating_value", ordered=False),
        "by_movie_occupation": mean_by(with_users, ["movie_id", "occupation"], "rating_value", ordered=False),
        "by_user": mean_by(with_movies, ["user_id"], "rating_value", ordered=False),
        "by_user_genre": mean_by(with_movies, ["user_id", "genres"], "rating_value", ordered=False),
        "similar_users": R.similar_users(ratings, target_user),
        "similar_movies": R.similar_movies(ratings, target_movie),
    }
    written = [(n, spark.read.parquet(write_table(df, f"{out_dir}/{n}"))) for n, df in outputs.items()]
    return output_counts(spark, written)


def movie_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ratings program over a table folder, targets user 123 and movie 10."""
    return movie_ratings(
        spark, read_table(spark, base_dir, "ratings"), read_table(spark, base_dir, "raters"),
        read_table(spark, base_dir, "movies"), work_path(spark, "movie_ratings"),
    )


def rating_correlation(spark: SparkSession, ratings: DataFrame, out_dir: str,
                       target_user: int = R.TARGET_USER, count: int = 5) -> DataFrame:
    """Movie label index by rating frequency and the users most Pearson-correlated with the target."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rows"))
    index = dense_index(counts, [F.col("n_rows").desc(), F.col("movie_id").cast("string").asc()], "label_index")
    written = [
        ("movie_index", spark.read.parquet(write_table(index.select("movie_id", "label_index", "n_rows"), f"{out_dir}/movie_index"))),
        ("top_users", spark.read.parquet(write_table(R.similar_users_by_pearson(ratings, target_user, count), f"{out_dir}/top_users"))),
    ]
    return output_counts(spark, written)


def rating_correlation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The correlation program over a table folder: target user 123, 5 users."""
    return rating_correlation(spark, read_table(spark, base_dir, "ratings"), work_path(spark, "rating_correlation"))
