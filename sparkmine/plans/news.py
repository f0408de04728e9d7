"""News analytics: title and headline word counts (overall, by publication
day, by topic), each topic's top words and their co-occurrence, sentiment by
topic, per-platform popularity rates, and validated news items.

Tokens are pieces of the text split on each single space; every news row
counts as given, repeats included, unless a query says otherwise.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators.columns import assemble_features
from sparkmine.operators.scaling import feature_correlation
from sparkmine.operators.words import top_words_by_group, word_cooccurrence, word_count, word_count_by
from sparkmine.session import checkpoint_root, work_path
from sparkmine.sources.change_log import add_changes, newest_rows
from sparkmine.sources.sinks import write_table
from sparkmine.sources.tables import read_table

FIELDS = ["title", "headline"]
PLATFORMS = ["Facebook", "GooglePlus", "LinkedIn"]
TOP_WORDS = 100
SHARED_CORPUS_TOPIC = "economy"
SERIES_PREFIX = "TS"
SLICE_MINUTES = 20


def _news(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "news")


# ---------------------------------------------------------------- word counts


def news_word_count(news: DataFrame, field: str) -> DataFrame:
    return word_count(news, field)


def news_word_count_by_day(news: DataFrame, field: str) -> DataFrame:
    return word_count_by(news, field, "publish_day", F.to_date("publish_date")).select(
        f"word_{field}", "publish_day", "count"
    )


def news_word_count_by_topic(news: DataFrame, field: str) -> DataFrame:
    return word_count_by(news, field, "topic", "topic").select(f"word_{field}", "topic", "count")


def news_title_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each title token over all news items, most frequent first."""
    return news_word_count(_news(spark, base_dir), "title")


def news_headline_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each headline token over all news items, most frequent first."""
    return news_word_count(_news(spark, base_dir), "headline")


def news_title_word_count_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each title token per calendar publication day."""
    return news_word_count_by_day(_news(spark, base_dir), "title")


def news_headline_word_count_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each headline token per calendar publication day."""
    return news_word_count_by_day(_news(spark, base_dir), "headline")


def news_title_word_count_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each title token per topic; NULL topic is a group."""
    return news_word_count_by_topic(_news(spark, base_dir), "title")


def news_headline_word_count_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each headline token per topic; NULL topic is a group."""
    return news_word_count_by_topic(_news(spark, base_dir), "headline")


# ---------------------------------------------------------------- top words and co-occurrence


def news_top_title_words_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most frequent title tokens of each topic."""
    return top_words_by_group(_news(spark, base_dir), "title", "topic", TOP_WORDS)


def news_top_headline_words_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most frequent headline tokens of each topic."""
    return top_words_by_group(_news(spark, base_dir), "headline", "topic", TOP_WORDS)


def topic_vocabulary(news: DataFrame, field: str) -> DataFrame:
    """Each topic's top words of ``field`` with their ranks, checkpointed once.

    The vocabulary feeds a size check, the co-occurrence join and the matrix
    labels; materialising it once keeps the word count from running again for
    each use.
    """
    checkpoint_root(news.sparkSession)
    return top_words_by_group(news, field, "topic", TOP_WORDS).checkpoint(eager=True)


def topic_cooccurrence(news: DataFrame, field: str, corpus_topic: str | None = None,
                       vocab: DataFrame | None = None) -> DataFrame:
    """Co-occurrence of each topic's top words in ``field`` (see ``word_cooccurrence``)."""
    vocab = vocab if vocab is not None else topic_vocabulary(news, field)
    return word_cooccurrence(news, field, "topic", vocab.select("topic", "word"), corpus_group=corpus_topic)


def news_title_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Σ tf(a)·tf(b) over each topic's own items, for pairs of its top 100 title words."""
    return topic_cooccurrence(_news(spark, base_dir), "title")


def news_headline_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Σ tf(a)·tf(b) over each topic's own items, for pairs of its top 100 headline words."""
    return topic_cooccurrence(_news(spark, base_dir), "headline")


def news_cooccurrence_economy_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each topic's top-100 word co-occurrences counted over economy items only.

    Every topic's vocabulary is counted against one shared corpus, which
    makes the matrices of different topics comparable; the per-topic
    queries above count each topic over its own items.
    """
    news = _news(spark, base_dir)
    parts = [
        topic_cooccurrence(news, f, SHARED_CORPUS_TOPIC).select(F.lit(f).alias("field"), "*")
        for f in FIELDS
    ]
    return parts[0].unionByName(parts[1])


def news_distinct_words_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct title and headline tokens per topic (HyperLogLog++, NULL topic included)."""
    return _distinct_words(_news(spark, base_dir), rsd)


def _distinct_words(news: DataFrame, rsd: float) -> DataFrame:
    words = news.select(
        "topic",
        F.explode(F.array(
            F.struct(F.lit("title").alias("f"), F.split("title", " ").alias("t")),
            F.struct(F.lit("headline").alias("f"), F.split("headline", " ").alias("t")),
        )).alias("x"),
    ).select("topic", F.col("x.f").alias("field"), F.explode("x.t").alias("word"))
    per_topic = words.groupBy("topic").agg(
        F.approx_count_distinct(F.when(F.col("field") == "title", F.col("word")), rsd).alias("title_words_approx"),
        F.approx_count_distinct(F.when(F.col("field") == "headline", F.col("word")), rsd).alias("headline_words_approx"),
    )
    topics = news.select("topic").distinct()
    return topics.join(per_topic, topics["topic"].eqNullSafe(per_topic["topic"]), "left").select(
        topics["topic"],
        F.coalesce("title_words_approx", F.lit(0)).cast("long").alias("title_words_approx"),
        F.coalesce("headline_words_approx", F.lit(0)).cast("long").alias("headline_words_approx"),
    )


# ---------------------------------------------------------------- sentiment and items


def news_sentiment_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum and mean of title and headline sentiment per non-NULL topic, in one aggregation."""
    news = _news(spark, base_dir).filter(F.col("topic").isNotNull())
    return news.groupBy("topic").agg(
        F.sum("sentiment_title").alias("total_title_score"),
        F.sum("sentiment_headline").alias("total_headline_score"),
        F.avg("sentiment_title").alias("avg_title_score"),
        F.avg("sentiment_headline").alias("avg_headline_score"),
    )


NEWS_COLUMNS = [
    "idlink", "title", "headline", "source", "topic", "publish_date", "sentiment_title",
    "sentiment_headline", "facebook", "googleplus", "linkedin",
]


def split_news_items(news: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated items (one row per idlink with its copy count) and the quarantine of bad rows.

    A row is bad when its topic is NULL or both title and headline are NULL.
    Exact repeats count once in both outputs.
    """
    reason = (
        F.when(F.col("topic").isNull(), F.lit("missing topic"))
        .when(F.col("title").isNull() & F.col("headline").isNull(), F.lit("missing title and headline"))
    )
    tagged = news.withColumn("_reason", reason)
    bad = tagged.filter(F.col("_reason").isNotNull()).dropDuplicates(NEWS_COLUMNS).withColumnRenamed("_reason", "reason")
    good = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    others = [c for c in NEWS_COLUMNS if c != "idlink"]
    items = good.groupBy("idlink").agg(
        F.count(F.lit(1)).alias("n_copies"), F.max(F.struct(*others)).alias("_row")
    )
    return items.select("idlink", *[F.col(f"_row.{c}").alias(c) for c in others], "n_copies"), bad


def merge_news_items(news: DataFrame, out_dir: str, number: int) -> DataFrame:
    """Merge news rows into the table of validated items under ``out_dir``, as batch ``number``; returns all current items.

    New idlinks are inserted and known ones replaced, their copy count too.  Bad rows go to a quarantine folder for each batch.
    """
    items, bad = split_news_items(news)
    write_table(bad, f"{out_dir}/quarantine/batch={number}")
    add_changes(items, f"{out_dir}/items", number)
    return newest_rows(news.sparkSession, f"{out_dir}/items", ["idlink"], items.schema).select(*items.columns)


def news_items_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated news items: one row per idlink, from a table they are merged into; bad rows are set apart."""
    return merge_news_items(_news(spark, base_dir), work_path(spark, "news_items"), 0)


def news_items_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct news rows set apart for a NULL topic or a missing title and headline, with the reason."""
    _, bad = split_news_items(_news(spark, base_dir))
    return bad


# ---------------------------------------------------------------- popularity


def series_columns(df: DataFrame, prefix: str = SERIES_PREFIX) -> list[str]:
    """Series columns in slice order: names of the prefix followed by a number."""
    pat = re.compile(rf"^{re.escape(prefix)}(\d+)$")
    found = [(int(m.group(1)), c) for c in df.columns if (m := pat.match(c))]
    return [c for _, c in sorted(found)]


def series_total(df: DataFrame, prefix: str = SERIES_PREFIX):
    """Sum of all series cells of a row as doubles; one NULL cell makes it NULL."""
    cols = series_columns(df, prefix)
    arr = F.array(*[F.col(c).cast("double") for c in cols])
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def popularity_rate(popularity: DataFrame, divisor: float, name: str) -> DataFrame:
    """Per row: the series total and the total divided by ``divisor``; no shuffle."""
    total = series_total(popularity)
    return popularity.select("idlink", "platform", "topic", total.alias("total")).withColumn(
        name, F.col("total") / F.lit(float(divisor))
    )


def popularity_by_hour(spark: SparkSession, base_dir: str, hours: int = 48) -> DataFrame:
    """Per item and platform: the series total and that total divided by 48 hours."""
    return popularity_rate(read_table(spark, base_dir, "popularity"), hours, "per_hour")


def popularity_by_day(spark: SparkSession, base_dir: str, days: int = 2) -> DataFrame:
    """Per item and platform: the series total divided by 2 days."""
    return popularity_rate(read_table(spark, base_dir, "popularity"), days, "per_day")


def popularity_slice_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every two time slices of the popularity series, per platform.

    Shows how early popularity tells later popularity.  Repeated series of an item on a platform count once.
    """
    popularity = read_table(spark, base_dir, "popularity").dropDuplicates(["idlink", "platform"])
    slices = series_columns(popularity)
    numbers = F.array(*[F.lit(int(c[len(SERIES_PREFIX):])) for c in slices])
    found = feature_correlation(assemble_features(popularity, slices, "series"), "series", "platform")
    return found.select(
        "platform", F.get(numbers, F.col("a")).alias("slice_a"), F.get(numbers, F.col("b")).alias("slice_b"), "pearson", "n_rows"
    )


def fold_series(popularity: DataFrame, prefix: str = SERIES_PREFIX, minutes: int = SLICE_MINUTES) -> DataFrame:
    """Wide series to long rows: one per distinct row and non-NULL cell, with slice number and minutes."""
    cols = series_columns(popularity, prefix)
    distinct = popularity.dropDuplicates()
    cells = F.array(*[
        F.struct(F.lit(int(c[len(prefix):])).alias("slice"), F.col(c).cast("int").alias("value")) for c in cols
    ])
    long = distinct.select("idlink", "platform", "topic", F.inline(cells))
    return long.filter(F.col("value").isNotNull()).select(
        "idlink", "platform", "topic", "slice", (F.col("slice") * minutes).cast("int").alias("minutes"), "value"
    )


def popularity_series_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide popularity series as one row per item, platform and time slice, written as a table partitioned by platform."""
    series = fold_series(read_table(spark, base_dir, "popularity"))
    path = write_table(series, work_path(spark, "popularity_series"), partition_by=["platform"])
    return spark.read.schema(series.schema).parquet(path).select(*series.columns)


def news_popularity_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per news topic and platform: items tracked, items ever seen, and mean final popularity.

    final is the last series cell when it is neither NULL nor -1.  Rows of one item and
    platform are copies and count once, so only the columns used are read; the join keeps matched items only.
    """
    pop = read_table(spark, base_dir, "popularity")
    last = series_columns(pop)[-1]
    final = F.when(F.col(last).isNotNull() & (F.col(last) != -1), F.col(last).cast("double"))
    series = pop.select("idlink", "platform", final.alias("final")).distinct()
    topics = _news(spark, base_dir).select("idlink", "topic").dropDuplicates()
    joined = series.join(topics, "idlink", "inner")
    return joined.groupBy("topic", "platform").agg(
        F.count_distinct("idlink").alias("n_items"),
        F.count_distinct(F.when(F.col("final").isNotNull(), F.col("idlink"))).alias("n_seen"),
        F.avg("final").alias("avg_final"),
    )


# ---------------------------------------------------------------- results stated in SQL


def _wc_sql(field: str) -> str:
    return f"""
SELECT w AS word_{field}, count(*) AS count
FROM (SELECT unnest(string_split({field}, ' ')) AS w FROM news WHERE {field} IS NOT NULL)
GROUP BY w ORDER BY count DESC, word_{field}
"""


def _wc_day_sql(field: str) -> str:
    return f"""
SELECT w AS word_{field}, publish_day, count(*) AS count
FROM (SELECT CAST(publish_date AS DATE) AS publish_day, unnest(string_split({field}, ' ')) AS w
      FROM news WHERE {field} IS NOT NULL)
GROUP BY w, publish_day
"""


def _wc_topic_sql(field: str) -> str:
    return f"""
SELECT w AS word_{field}, topic, count(*) AS count
FROM (SELECT topic, unnest(string_split({field}, ' ')) AS w FROM news WHERE {field} IS NOT NULL)
GROUP BY w, topic
"""


def _top_sql(field: str) -> str:
    return f"""
WITH c AS (
  SELECT topic, w AS word, count(*) AS count
  FROM (SELECT topic, unnest(string_split({field}, ' ')) AS w FROM news WHERE {field} IS NOT NULL AND topic IS NOT NULL)
  GROUP BY topic, w
), r AS (
  SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM c
)
SELECT topic, rank, word, count FROM r WHERE rank <= 100
"""


def _cooc_sql(field: str, corpus_topic: str | None = None) -> str:
    corpus = "i.topic = v.topic" if corpus_topic is None else f"i.topic = '{corpus_topic}'"
    return _top_sql(field).replace("SELECT topic, rank, word, count FROM r WHERE rank <= 100", f"""
, v AS (SELECT topic, word FROM r WHERE rank <= 100),
items AS (SELECT row_number() OVER () AS item, topic, string_split({field}, ' ') AS toks FROM news WHERE {field} IS NOT NULL),
tf AS (
  SELECT item, topic, w AS word, count(*) AS tf
  FROM (SELECT item, topic, unnest(toks) AS w FROM items) GROUP BY item, topic, w
),
m AS (SELECT v.topic AS vtopic, tf.item, tf.word, tf.tf FROM tf JOIN v ON tf.word = v.word
      JOIN (SELECT DISTINCT item, topic FROM items) i ON i.item = tf.item WHERE {corpus})
SELECT a.vtopic AS topic, a.word AS word_a, b.word AS word_b, sum(a.tf * b.tf) AS count
FROM m a JOIN m b ON a.vtopic = b.vtopic AND a.item = b.item
GROUP BY 1, 2, 3
""")


NEWS_TITLE_WORD_COUNT_SQL = _wc_sql("title")
NEWS_HEADLINE_WORD_COUNT_SQL = _wc_sql("headline")
NEWS_TITLE_WORD_COUNT_BY_DATE_SQL = _wc_day_sql("title")
NEWS_HEADLINE_WORD_COUNT_BY_DATE_SQL = _wc_day_sql("headline")
NEWS_TITLE_WORD_COUNT_BY_TOPIC_SQL = _wc_topic_sql("title")
NEWS_HEADLINE_WORD_COUNT_BY_TOPIC_SQL = _wc_topic_sql("headline")
NEWS_TOP_TITLE_WORDS_BY_TOPIC_SQL = _top_sql("title")
NEWS_TOP_HEADLINE_WORDS_BY_TOPIC_SQL = _top_sql("headline")
NEWS_TITLE_COOCCURRENCE_SQL = _cooc_sql("title")
NEWS_HEADLINE_COOCCURRENCE_SQL = _cooc_sql("headline")
NEWS_COOCCURRENCE_ECONOMY_CORPUS_SQL = (
    "SELECT 'title' AS field, * FROM (" + _cooc_sql("title", SHARED_CORPUS_TOPIC) + ")\nUNION ALL\n"
    + "SELECT 'headline' AS field, * FROM (" + _cooc_sql("headline", SHARED_CORPUS_TOPIC) + ")"
)

NEWS_SENTIMENT_BY_TOPIC_SQL = """
SELECT topic, sum(sentiment_title) AS total_title_score, sum(sentiment_headline) AS total_headline_score,
       avg(sentiment_title) AS avg_title_score, avg(sentiment_headline) AS avg_headline_score
FROM news WHERE topic IS NOT NULL GROUP BY topic
"""

NEWS_ITEMS_CLEAN_SQL = """
SELECT idlink, any_value(title) AS title, any_value(headline) AS headline, any_value(source) AS source,
       any_value(topic) AS topic, any_value(publish_date) AS publish_date,
       any_value(sentiment_title) AS sentiment_title, any_value(sentiment_headline) AS sentiment_headline,
       any_value(facebook) AS facebook, any_value(googleplus) AS googleplus, any_value(linkedin) AS linkedin,
       count(*) AS n_copies
FROM news WHERE topic IS NOT NULL AND NOT (title IS NULL AND headline IS NULL)
GROUP BY idlink
"""


POPULARITY_BY_HOUR_SQL = """
SELECT idlink, platform, topic, total, total / 48 AS per_hour
FROM (SELECT idlink, platform, topic, {total} AS total FROM popularity)
"""
POPULARITY_BY_DAY_SQL = """
SELECT idlink, platform, topic, total, total / 2 AS per_day
FROM (SELECT idlink, platform, topic, {total} AS total FROM popularity)
"""
_TOTAL_OF_SLICES = " + ".join(f"CAST(TS{i} AS DOUBLE)" for i in range(1, 145))
POPULARITY_BY_HOUR_SQL = POPULARITY_BY_HOUR_SQL.replace("{total}", _TOTAL_OF_SLICES)
POPULARITY_BY_DAY_SQL = POPULARITY_BY_DAY_SQL.replace("{total}", _TOTAL_OF_SLICES)

POPULARITY_SERIES_LONG_SQL = """
SELECT idlink, platform, topic, CAST(substr(name, 3) AS INTEGER) AS slice,
       CAST(substr(name, 3) AS INTEGER) * 20 AS minutes, value
FROM (UNPIVOT (SELECT DISTINCT * FROM popularity) ON COLUMNS('^TS[0-9]+$') INTO NAME name VALUE value)
"""

NEWS_POPULARITY_BY_TOPIC_SQL = """
WITH p AS (SELECT DISTINCT * FROM popularity),
s AS (SELECT idlink, platform, CASE WHEN TS144 IS NOT NULL AND TS144 <> -1 THEN CAST(TS144 AS DOUBLE) END AS final FROM p),
n AS (SELECT DISTINCT idlink, topic FROM news)
SELECT n.topic, s.platform, count(DISTINCT s.idlink) AS n_items,
       count(DISTINCT CASE WHEN final IS NOT NULL THEN s.idlink END) AS n_seen, avg(final) AS avg_final
FROM s JOIN n ON s.idlink = n.idlink GROUP BY 1, 2
"""

POPULARITY_SLICE_CORRELATION_SQL = """
WITH d AS (SELECT DISTINCT ON (idlink, platform) * EXCLUDE (topic) FROM popularity),
cells AS (SELECT idlink, platform, CAST(substr(name, 3) AS INTEGER) AS slice, CAST(value AS DOUBLE) AS value
          FROM d UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^TS[0-9]+$')))),
p AS (SELECT a.platform, a.slice AS slice_a, b.slice AS slice_b, CASE WHEN b.value IS NOT NULL THEN a.value END AS x,
             CASE WHEN a.value IS NOT NULL THEN b.value END AS y
      FROM cells a JOIN cells b ON a.idlink = b.idlink AND a.platform = b.platform AND a.slice < b.slice)
SELECT platform, slice_a, slice_b, CASE WHEN count(x) > 1 AND min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS pearson,
       count(x) AS n_rows
FROM p GROUP BY platform, slice_a, slice_b
"""
