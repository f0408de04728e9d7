import pytest

from sparkmine.plans import articles as A
from sparkmine.plans import news as N
from tests.oracle import assert_same, duckdb_over

CASES = [
    (A.article_title_word_count, A.ARTICLE_TITLE_WORD_COUNT_SQL),
    (A.article_content_word_count, A.ARTICLE_CONTENT_WORD_COUNT_SQL),
    (A.article_title_word_count_by_date, A.ARTICLE_TITLE_WORD_COUNT_BY_DATE_SQL),
    (A.article_distinct_dates, A.ARTICLE_DISTINCT_DATES_SQL),
    (A.article_daily_ratio, A.ARTICLE_DAILY_RATIO_SQL),
    (A.article_counts_by_date_author, A.ARTICLE_COUNTS_BY_DATE_AUTHOR_SQL),
    (A.article_author_daily_share, A.ARTICLE_AUTHOR_DAILY_SHARE_SQL),
    (A.article_space_filter, A.ARTICLE_SPACE_FILTER_SQL),
    (N.news_title_word_count, N.NEWS_TITLE_WORD_COUNT_SQL),
    (N.news_headline_word_count, N.NEWS_HEADLINE_WORD_COUNT_SQL),
    (N.news_title_word_count_by_date, N.NEWS_TITLE_WORD_COUNT_BY_DATE_SQL),
    (N.news_headline_word_count_by_date, N.NEWS_HEADLINE_WORD_COUNT_BY_DATE_SQL),
    (N.news_title_word_count_by_topic, N.NEWS_TITLE_WORD_COUNT_BY_TOPIC_SQL),
    (N.news_headline_word_count_by_topic, N.NEWS_HEADLINE_WORD_COUNT_BY_TOPIC_SQL),
    (N.news_top_title_words_by_topic, N.NEWS_TOP_TITLE_WORDS_BY_TOPIC_SQL),
    (N.news_top_headline_words_by_topic, N.NEWS_TOP_HEADLINE_WORDS_BY_TOPIC_SQL),
    (N.news_title_cooccurrence, N.NEWS_TITLE_COOCCURRENCE_SQL),
    (N.news_headline_cooccurrence, N.NEWS_HEADLINE_COOCCURRENCE_SQL),
    (N.news_cooccurrence_economy_corpus, N.NEWS_COOCCURRENCE_ECONOMY_CORPUS_SQL),
    (N.news_sentiment_by_topic, N.NEWS_SENTIMENT_BY_TOPIC_SQL),
    (N.news_items_clean, N.NEWS_ITEMS_CLEAN_SQL),
    (N.popularity_by_hour, N.POPULARITY_BY_HOUR_SQL),
    (N.popularity_by_day, N.POPULARITY_BY_DAY_SQL),
    (N.popularity_series_long, N.POPULARITY_SERIES_LONG_SQL),
    (N.news_popularity_by_topic, N.NEWS_POPULARITY_BY_TOPIC_SQL),
    (N.popularity_slice_correlation, N.POPULARITY_SLICE_CORRELATION_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duckdb_over(sf001), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), duckdb_over(odd_dir), sql)


def test_shares_sum_to_one(spark, sf001):
    from pyspark.sql import functions as F

    sums = A.article_author_daily_share(spark, sf001).groupBy("date").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_cooccurrence_small_text(spark):
    from sparkmine.operators.words import word_cooccurrence

    # tiny made-up items: "a b a" and "b c" in topic t, "a c" in topic u
    df = spark.createDataFrame([("t", "a b a"), ("t", "b c"), ("u", "a c"), ("t", "a b a")], "topic string, title string")
    vocab = spark.createDataFrame([("t", "a"), ("t", "b"), ("t", "c"), ("u", "a"), ("u", "c")], "topic string, word string")
    got = {(r.topic, r.word_a, r.word_b): r["count"] for r in word_cooccurrence(df, "title", "topic", vocab).collect()}
    assert got[("t", "a", "a")] == 8 and got[("t", "a", "b")] == 4 and got[("t", "b", "b")] == 3
    assert got[("t", "b", "c")] == 1 and ("t", "a", "c") not in got
    assert got[("u", "a", "c")] == 1 == got[("u", "c", "a")]


def test_distinct_words_approx_within_error(spark, sf001):
    import duckdb

    got = {r.topic: r for r in N.news_distinct_words_approx(spark, sf001).collect()}
    exact = duckdb.sql(f"""
        SELECT topic, count(DISTINCT t) FILTER (WHERE f = 't') AS tw, count(DISTINCT t) FILTER (WHERE f = 'h') AS hw
        FROM (SELECT topic, 't' AS f, unnest(string_split(title, ' ')) AS t FROM '{sf001}/news.parquet'
              UNION ALL SELECT topic, 'h', unnest(string_split(headline, ' ')) FROM '{sf001}/news.parquet')
        GROUP BY topic""").fetchall()
    for topic, tw, hw in exact:
        r = got[topic]
        for est, ex in ((r.title_words_approx, tw), (r.headline_words_approx, hw)):
            assert abs(est - ex) <= (10 if ex < 200 else 0.05 * ex)


def test_upsert_by_url_counts(spark, sf001):
    import duckdb

    got = {r.url: (r.n_versions, r.n_distinct) for r in A.article_upsert_by_url(spark, sf001).collect()}
    exp = duckdb.sql(f"""SELECT url, count(*), count(DISTINCT (title, content, author, date, postexcerpt))
                         FROM '{sf001}/articles.parquet' GROUP BY url""").fetchall()
    assert got == {u: (a, b) for u, a, b in exp}


def test_cooccurrence_matches_counts_of_positions(spark, odd_dir):
    from collections import Counter, defaultdict

    from sparkmine.operators.words import top_words_by_group, word_cooccurrence

    news = spark.read.parquet(f"{odd_dir}/news.parquet")
    vocab = top_words_by_group(news, "headline", "topic", 100).select("topic", "word")
    words, expected = defaultdict(set), Counter()
    for topic, word in vocab.collect():
        words[topic].add(word)
    for topic, headline in news.select("topic", "headline").collect():
        kept = [w for w in (headline or "").split(" ") if headline is not None and w in words[topic]]
        expected.update((topic, a, b) for a in kept for b in kept)
    got = {(r.topic, r.word_a, r.word_b): r["count"] for r in word_cooccurrence(news, "headline", "topic", vocab).collect()}
    assert got == expected and len(got) > 100
