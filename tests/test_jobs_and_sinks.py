import csv
import glob
import os

import pytest
from pyspark.errors import AnalysisException

from sparkmine.plans import articles as A
from sparkmine.plans import jobs as J
from sparkmine.plans import news as N
from sparkmine.plans import power as P
from sparkmine.plans import ratings as R
from sparkmine.plans import wire as W
from sparkmine.sources import change_log, sinks
from sparkmine.sources.tables import SCHEMAS, read_table


def counts(df):
    return {r.output: r.n_rows for r in df.collect()}


def test_power_profile_writes_summary_and_ordered_rows(spark, sf001, scratch):
    readings = read_table(spark, sf001, "power_readings")
    got = counts(J.power_profile(spark, readings, scratch))
    assert got == {"summary": 4, "scaled_rows": readings.count()}
    lines = []
    for p in sorted(glob.glob(f"{scratch}/scaled_rows/part-*.csv")):
        with open(p) as f:
            lines += [list(map(float, r)) for r in csv.reader(f)]
    assert len(lines) == readings.count() and all(len(r) == 4 and all(0 <= v <= 1 for v in r) for r in lines)
    with pytest.raises(AnalysisException):
        J.power_profile(spark, readings, scratch)
    assert counts(J.power_profile(spark, readings, f"{scratch}/again")) == got


def test_articles_job_writes_the_rows_of_its_queries(spark, sf001, scratch):
    table = read_table(spark, sf001, "articles")
    got = counts(J.space_articles(spark, table, scratch))
    queries = {"title_words": A.article_title_word_count, "title_words_by_date": A.article_title_word_count_by_date,
               "daily_ratio": A.article_daily_ratio, "author_daily_share": A.article_author_daily_share,
               "space_filter": A.article_space_filter}
    assert got == {name: query(spark, sf001).count() for name, query in queries.items()}
    read = spark.read.options(header=True, multiLine=True).csv(f"{scratch}/space_filter")
    assert sorted(map(repr, read.collect())) == sorted(map(repr, A.article_space_filter(spark, sf001).collect()))
    with pytest.raises(AnalysisException):
        J.space_articles(spark, table, scratch)


def test_gap_minutes_count_whole_minutes(spark, scratch):
    # made-up readings, half a minute past 10:00 and ten seconds past 10:02
    measures = SCHEMAS["power_readings"].names[3:]
    rows = [(1, "1/1/2007", t, *["1.0"] * len(measures)) for t in ("10:00:30", "10:02:10")]
    spark.createDataFrame(rows, SCHEMAS["power_readings"]).write.parquet(f"{scratch}/power_readings.parquet")
    assert P.power_quality_by_meter(spark, scratch).first().n_gap_minutes == 1


def test_movie_ratings_job_counts_match_queries(spark, sf001, scratch):
    got = counts(J.movie_ratings(spark, read_table(spark, sf001, "ratings"), read_table(spark, sf001, "raters"),
                                 read_table(spark, sf001, "movies"), scratch))
    assert got["by_movie"] == R.avg_rating_by_movie(spark, sf001).count()
    assert got["by_user_genre"] == R.avg_rating_by_user_genre(spark, sf001).count()
    assert got["similar_users"] == 20 and got["similar_movies"] == 20
    assert spark.read.parquet(f"{scratch}/quarantine").count() == R.ratings_quarantine(spark, sf001).count()


def test_news_matrices_round_trip(spark, sf001, scratch):
    news = read_table(spark, sf001, "news")
    got = counts(J.news_analysis(spark, news, read_table(spark, sf001, "popularity"), scratch))
    cells = {(r.topic, r.word_a, r.word_b): r["count"] for r in N.news_title_cooccurrence(spark, sf001).collect()}
    vocab = N.news_top_title_words_by_topic(spark, sf001).collect()
    for topic in {r.topic for r in vocab}:
        words = [r.word for r in sorted((r for r in vocab if r.topic == topic), key=lambda r: r.rank)]
        assert got[f"{topic}_title"] == len(words)
        (path,) = glob.glob(f"{scratch}/matrices/matrix={topic}_title/part-*.txt")
        with open(path, newline="") as f:
            rows = list(csv.reader(f))
        assert rows[0] == [""] + words
        for i, a in enumerate(words):
            assert rows[i + 1][0] == a
            assert [int(v) for v in rows[i + 1][1:]] == [cells.get((topic, a, b), 0) for b in words]


def test_similar_documents_job(spark, sf001, scratch):
    got = counts(J.similar_documents(spark, read_table(spark, sf001, "wire_files"), scratch))
    assert got["signatures"] % 5 == 0 and got["signatures"] > 0
    assert got["buckets"] == got["bucket_report"] and got["records"] == got["bodies"] and got["quarantine"] >= 1
    text = spark.read.text(f"{scratch}/bucket_report").collect()
    assert all(r.value.startswith("Band: ") for r in text)


def test_newest_rows_of_a_change_log(spark, scratch):
    root, schema = f"{scratch}/table", "k long, v string"

    def add(rows, number):
        change_log.add_changes(spark.createDataFrame(rows, schema), root, number)

    def now():
        return sorted((-1 if r.k is None else r.k, r.v) for r in change_log.newest_rows(spark, root, ["k"], schema).collect())

    assert now() == []
    add([(1, "a"), (2, "b"), (None, "n")], 0)
    add([(2, None), (3, "c"), (None, "N")], 1)
    add([(2, None), (3, "c"), (None, "N")], 1)
    assert now() == [(-1, "N"), (1, "a"), (2, None), (3, "c")]
    assert change_log.read_changes(spark, root, schema).count() == 6
    # a write that stopped half-way
    spark.createDataFrame([(9, "x", 2)], schema + ", _batch long").write.parquet(f"{root}/000000000002-half")
    os.rename(f"{root}/000000000002-half/_SUCCESS", f"{root}/000000000002-half/_unfinished")
    assert now() == [(-1, "N"), (1, "a"), (2, None), (3, "c")]


def test_articles_merge_adds_up_versions(spark, scratch):
    # made-up scrapes: (url, title), the other columns are null
    def scrapes(*rows):
        return spark.createDataFrame([dict(url=u, title=t) for u, t in rows], ", ".join(f"{c} string" for c in A.ARTICLE_COLUMNS))

    A.add_scrapes(scrapes(("u", "b"), ("u", "b"), ("u", "a"), ("v", "x")), f"{scratch}/log", 0)
    A.add_scrapes(scrapes(("u", "a"), ("w", None)), f"{scratch}/log", 1)
    got = {r.url: (r.title, r.n_versions, r.n_distinct) for r in A.current_articles(spark, f"{scratch}/log").collect()}
    assert got == {"u": ("a", 4, 2), "v": ("x", 1, 1), "w": (None, 1, 1)}


def test_news_merge_replaces_known_items(spark, sf001, odd_dir, scratch):
    first = N.merge_news_items(read_table(spark, sf001, "news"), scratch, 0)
    n = first.count()
    both = N.merge_news_items(read_table(spark, odd_dir, "news"), scratch, 1)
    newer = {r.idlink: r for r in N.news_items_clean(spark, odd_dir).collect()}
    rows = both.collect()
    assert len({r.idlink for r in rows}) == len(rows) >= n
    assert all(r == newer[r.idlink] for r in rows if r.idlink in newer)
    want = N.news_items_quarantine(spark, sf001).count() + N.news_items_quarantine(spark, odd_dir).count()
    assert spark.read.parquet(f"{scratch}/quarantine").count() == want


@pytest.mark.parametrize("query,table,quarantine", [
    (R.ratings_typed, "ratings", R.ratings_quarantine), (P.power_readings_typed, "power_readings", P.power_readings_quarantine),
    (W.wire_records, None, W.wire_truncated_records),
], ids=["ratings", "readings", "records"])
def test_queries_write_a_table_and_its_quarantine(spark, sf001, query, table, quarantine):
    rows = query(spark, sf001)
    folder = os.path.dirname(os.path.dirname(rows.inputFiles()[0]))
    written = spark.read.parquet(f"{folder}/quarantine")
    assert sorted(map(repr, written.collect())) == sorted(map(repr, quarantine(spark, sf001).collect()))
    if table:
        assert rows.count() + written.count() == read_table(spark, sf001, table).count()
    else:
        assert spark.read.parquet(f"{folder}/files_with_bad_bytes").count() == W.wire_files_with_bad_bytes(spark, sf001).count() > 0


def test_popularity_series_has_a_folder_for_each_platform(spark, sf001):
    folders = {os.path.basename(os.path.dirname(f)) for f in N.popularity_series_long(spark, sf001).inputFiles()}
    assert folders == {"platform=Facebook", "platform=GooglePlus", "platform=LinkedIn"}


def test_matrix_joins_by_user_without_a_shuffle(spark, sf001):
    matrix = R.user_movie_matrix(spark, sf001)
    pairs = matrix.join(matrix.withColumnRenamed("movie_id", "other").hint("merge"), "user_id").groupBy("user_id").count()
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.count() == matrix.select("user_id").distinct().count()


def test_similar_documents_from_sgm_folder(spark, sf001, scratch):
    import pyarrow.parquet as pq

    folder = f"{scratch}/sgm"
    os.makedirs(folder)
    for row in pq.read_table(f"{sf001}/wire_files.parquet").to_pylist():
        with open(f"{folder}/{os.path.basename(row['path'])}", "wb") as f:
            f.write(row["content"])
    from_folder = counts(J.similar_documents_from_folder(spark, folder, f"{scratch}/a"))
    from_table = counts(J.similar_documents(spark, read_table(spark, sf001, "wire_files"), f"{scratch}/b"))
    assert from_folder == from_table


def test_plans_have_no_python_or_cartesian_nodes(spark, sf001):
    from sparkmine.plans import articles, news, power, ratings, wire

    fns = [ratings.similar_users_cosine, ratings.user_pairs_cosine, ratings.genre_rating_summary,
           news.news_title_cooccurrence, news.news_cooccurrence_economy_corpus, news.popularity_by_hour,
           articles.article_daily_ratio, articles.article_author_daily_share, power.power_minmax_scaled,
           power.power_correlation_matrix, wire.wire_similar_pairs, wire.wire_candidate_pairs]
    for fn in fns:
        plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (fn.__name__, bad)


def test_csv_and_text_round_trips(spark, scratch):
    from sparkmine.operators.columns import project
    from sparkmine.sources.text import read_delimited, read_multiline_csv

    # made-up rows with commas, quotes and line breaks inside fields
    rows = [("a, b", 'say "hi"', "x"), ("line one\nline two", "", None), ("plain", "p", "q")]
    df = spark.createDataFrame(rows, "t string, u string, v string")
    back = read_multiline_csv(spark, sinks.write_csv(df, f"{scratch}/csv"))
    got = sorted((r.t, r.u or "", r.v) for r in back.collect())
    assert got == sorted((t, u, v) for t, u, v in rows)
    simple = project(df.filter("t = 'plain'"), keep=["t", "u"], rename={"u": "w"})
    assert read_delimited(spark, sinks.write_csv(simple, f"{scratch}/simple")).collect()[0].asDict() == {"t": "plain", "w": "p"}
    lines = spark.createDataFrame([("Band: 0, Hash: 1-2",)], "line string")
    assert spark.read.text(sinks.write_text(lines, f"{scratch}/txt")).first().value == "Band: 0, Hash: 1-2"


def test_signature_writers(spark, scratch):
    sigs = spark.createDataFrame([(2, [5, 6]), (1, [3, 4])], "doc_id long, signature array<long>")
    path = sinks.write_signatures(sigs, f"{scratch}/long")
    assert sorted((r.doc_id, r.signature) for r in sinks.read_signatures(spark, path).collect()) == [(1, [3, 4]), (2, [5, 6])]
    long = spark.read.option("header", True).csv(path)
    assert sorted((int(r.hash_index), int(r.doc_id), int(r.value)) for r in long.collect()) == [
        (0, 1, 3), (0, 2, 5), (1, 1, 4), (1, 2, 6)]
