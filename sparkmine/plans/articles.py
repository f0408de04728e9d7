"""Space-news article analytics: title and content word counts, counts by
date, per-date ratios and author shares, a whole-token keyword filter, and
folding of repeated scrapes into one row per url.

Dates and authors are raw text; every row counts as given, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators.aggregate import (
    count_distinct,
    count_per_distinct_key,
    counts_with_group_totals,
    share_within_group,
)
from sparkmine.operators.words import keyword_filter, word_count, word_count_by
from sparkmine.session import work_path
from sparkmine.sources.change_log import add_changes, read_changes
from sparkmine.sources.tables import read_table

KEYWORDS = ["space", "Space"]
ARTICLE_COLUMNS = ["url", "title", "content", "author", "date", "postexcerpt"]


def _articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "articles")


def article_title_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each title token across all articles, most frequent first."""
    return word_count(_articles(spark, base_dir), "title")


def article_content_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each content token across all articles, most frequent first."""
    return word_count(_articles(spark, base_dir), "content")


def article_title_word_count_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each title token per raw date string; NULL date is a group."""
    df = word_count_by(_articles(spark, base_dir), "title", "date", "date")
    return df.select("word_title", "date", "count")


def article_distinct_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct non-NULL date strings."""
    return count_distinct(_articles(spark, base_dir), "date", "n_dates")


def article_daily_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles per date divided by the number of distinct dates (the NULL date has a row, not a share of the divisor)."""
    return count_per_distinct_key(_articles(spark, base_dir), "date", "n_articles", "ratio").select(
        "date", "n_articles", "ratio"
    )


def article_counts_by_date_author(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles per (date, author), with the date's total alongside; NULLs are groups."""
    return counts_with_group_totals(_articles(spark, base_dir), "date", "author")


def article_author_daily_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each author's share of a date's articles; NULL dates drop out, a NULL author is kept."""
    return share_within_group(_articles(spark, base_dir), "date", "author", "share")


def article_space_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles whose title and excerpt both hold "space" or "Space" as a whole token."""
    kept = keyword_filter(_articles(spark, base_dir), ["title", "postexcerpt"], KEYWORDS)
    return kept.select("title", "postexcerpt")


def add_scrapes(articles: DataFrame, log_root: str, number: int) -> None:
    """Merge scraped articles into the articles table at ``log_root``, as batch ``number``.

    Exact copies are counted before the shuffle, so a url scraped many times costs one row per distinct version.
    """
    add_changes(articles.groupBy(*ARTICLE_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows")), log_root, number)


def current_articles(spark: SparkSession, log_root: str) -> DataFrame:
    """One row per url of the articles table: its newest version and its numbers of rows and of distinct rows in all batches.

    Of several versions in the newest batch the greatest by column order is kept, which makes reruns deterministic.
    """
    scrapes = read_changes(spark, log_root, ", ".join(f"{c} string" for c in ARTICLE_COLUMNS) + ", n_rows long")
    versions = scrapes.groupBy(*ARTICLE_COLUMNS).agg(F.sum("n_rows").alias("n_rows"), F.max("_batch").alias("batch"))
    others = [c for c in ARTICLE_COLUMNS if c != "url"]
    folded = versions.groupBy("url").agg(
        F.max(F.struct("batch", *others)).alias("newest"), F.sum("n_rows").alias("n_versions"), F.count(F.lit(1)).alias("n_distinct")
    )
    return folded.select("url", *(f"newest.{c}" for c in others), "n_versions", "n_distinct")


def article_upsert_by_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per url, folding repeated scrapes, from an articles table that the scrapes are merged into."""
    log_root = work_path(spark, "articles")
    add_scrapes(_articles(spark, base_dir), log_root, 0)
    return current_articles(spark, log_root)


# ---------------------------------------------------------------- results stated in SQL

ARTICLE_TITLE_WORD_COUNT_SQL = """
SELECT w AS word_title, count(*) AS count
FROM (SELECT unnest(string_split(title, ' ')) AS w FROM articles WHERE title IS NOT NULL)
GROUP BY w ORDER BY count DESC, word_title
"""

ARTICLE_CONTENT_WORD_COUNT_SQL = """
SELECT w AS word_content, count(*) AS count
FROM (SELECT unnest(string_split(content, ' ')) AS w FROM articles WHERE content IS NOT NULL)
GROUP BY w ORDER BY count DESC, word_content
"""

ARTICLE_TITLE_WORD_COUNT_BY_DATE_SQL = """
SELECT w AS word_title, date, count(*) AS count
FROM (SELECT date, unnest(string_split(title, ' ')) AS w FROM articles WHERE title IS NOT NULL)
GROUP BY w, date ORDER BY count DESC, date NULLS FIRST, word_title
"""

ARTICLE_DISTINCT_DATES_SQL = "SELECT count(DISTINCT date) AS n_dates FROM articles"

ARTICLE_DAILY_RATIO_SQL = """
SELECT date, count(*) AS n_articles,
       count(*) / nullif((SELECT count(DISTINCT date) FROM articles), 0) AS ratio
FROM articles GROUP BY date
"""

ARTICLE_COUNTS_BY_DATE_AUTHOR_SQL = """
SELECT date, author, count(*) AS n_articles,
       sum(count(*)) OVER (PARTITION BY date) AS n_date_articles
FROM articles GROUP BY date, author
"""

ARTICLE_AUTHOR_DAILY_SHARE_SQL = """
SELECT date, author, count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
FROM articles WHERE date IS NOT NULL GROUP BY date, author
"""

ARTICLE_SPACE_FILTER_SQL = """
SELECT title, postexcerpt FROM articles
WHERE list_has_any(string_split(title, ' '), ['space', 'Space'])
  AND list_has_any(string_split(postexcerpt, ' '), ['space', 'Space'])
"""
