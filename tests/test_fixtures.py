"""Golden tests of the generic operators on tiny made-up files in the raw text formats."""

import math
import os

from pyspark.sql import functions as F

from sparkmine.functions.parse import as_number
from sparkmine.operators.aggregate import count_distinct, count_per_distinct_key, describe_columns, mean_by, share_within_group
from sparkmine.operators.columns import assemble_features, cast_columns, fill_nulls, split_by_key
from sparkmine.operators.ranking import index_labels
from sparkmine.operators.scaling import min_max_scale
from sparkmine.operators.similarity import cosine_to_target, item_matrix, pearson_to_target
from sparkmine.operators.words import keyword_filter, top_words_by_group, word_cooccurrence, word_count
from sparkmine.plans.news import series_total
from sparkmine.sources import text as T


def write(folder, name, content, mode="w"):
    path = os.path.join(folder, name)
    with open(path, mode) as f:
        f.write(content)
    return path


def test_power_fixture(spark, scratch):
    # made-up meter readings, one missing row
    path = write(scratch, "power.txt", "row_id;Global_active_power;Global_reactive_power;Voltage;Global_intensity\n"
                 "1;4.0;0.0;240.0;16.0\n2;?;?;?;\n3;2.0;0.0;120.0;4.0\n")
    cols = ["Global_active_power", "Global_reactive_power", "Voltage", "Global_intensity"]
    df = fill_nulls(cast_columns(T.read_delimited(spark, path, ";"), cols), cols, 0.0)
    stats = {r.column: r for r in describe_columns(df, cols).collect()}
    assert (stats["Voltage"]["count"], stats["Voltage"].mean, stats["Voltage"].stddev) == (3, 120, 120)
    assert abs(stats["Global_intensity"].mean - 6.666667) < 1e-6 and abs(stats["Global_intensity"].stddev - 8.326664) < 1e-6
    scaled = {r.row_id: r for r in min_max_scale(df, cols, ["row_id"]).collect()}
    assert [scaled[i].scaled_Global_intensity for i in "123"] == [1.0, 0.0, 0.25]
    assert [scaled[i].scaled_Global_reactive_power for i in "123"] == [0.5, 0.5, 0.5]


ARTICLES = (
    "title,content,date,author,postexcerpt\n"
    'Space race,"line one\nline two",d1,ann,to space now\n'
    'space  race,"x, y",d1,bob,deep space.\n'
    "SPACE news,x,d1,ann,space\n"
    "Space,x,d2,,\n"
    ",x,,bob,space\n"
)


def test_articles_fixture(spark, scratch):
    df = T.read_multiline_csv(spark, write(scratch, "articles.csv", ARTICLES))
    assert df.count() == 5
    wc = {r.word_title: r["count"] for r in word_count(df, "title").collect()}
    assert wc == {"Space": 2, "race": 2, "space": 1, "SPACE": 1, "news": 1, "": 1}
    assert count_distinct(df, "date", "n").first().n == 2
    ratio = {r.date: r.ratio for r in count_per_distinct_key(df, "date", "n", "ratio").collect()}
    assert ratio == {"d1": 1.5, "d2": 0.5, None: 0.5}
    share = {(r.date, r.author): round(r.share, 6) for r in share_within_group(df, "date", "author").collect()}
    assert share == {("d1", "ann"): 0.666667, ("d1", "bob"): 0.333333, ("d2", None): 1.0}
    kept = keyword_filter(df, ["title", "postexcerpt"], ["space", "Space"]).collect()
    assert [(r.title, r.postexcerpt) for r in kept] == [("Space race", "to space now")]


NEWS = (
    "Title,Headline,Topic,PublishDate,SentimentTitle,SentimentHeadline\n"
    'a b a,"say ""hi"", ok",economy,2020-01-01 08:00:00,0.5,0.25\n'
    "b c,h,economy,2020-01-01 09:00:00,-0.25,0.25\n"
    "a c,h,microsoft,2020-01-02 08:00:00,,1.0\n"
    ",h,microsoft,2020-01-02 09:00:00,0.5,x\n"
)


def test_news_fixture(spark, scratch):
    df = T.read_quoted_csv(spark, write(scratch, "news.csv", NEWS))
    assert df.first().Headline == 'say "hi", ok'
    typed = cast_columns(df, ["SentimentTitle", "SentimentHeadline"])
    sent = {r.Topic: (r.t, r.h, r.at, r.ah) for r in typed.groupBy("Topic").agg(
        F.sum("SentimentTitle").alias("t"), F.sum("SentimentHeadline").alias("h"),
        F.avg("SentimentTitle").alias("at"), F.avg("SentimentHeadline").alias("ah")).collect()}
    assert sent == {"economy": (0.25, 0.5, 0.125, 0.25), "microsoft": (0.5, 1.0, 0.5, 1.0)}
    top = top_words_by_group(df, "Title", "Topic", 100)
    assert {(r.Topic, r.word): r["count"] for r in top.collect()} == {
        ("economy", "a"): 2, ("economy", "b"): 2, ("economy", "c"): 1, ("microsoft", "a"): 1, ("microsoft", "c"): 1}
    vocab = top.select(F.col("Topic"), "word")
    own = {(r.Topic, r.word_a, r.word_b): r["count"] for r in word_cooccurrence(df, "Title", "Topic", vocab).collect()}
    assert own[("economy", "a", "a")] == 4 and own[("economy", "a", "b")] == 2 == own[("economy", "b", "a")]
    assert own[("economy", "b", "b")] == 2 and own[("economy", "b", "c")] == 1 and own[("economy", "c", "c")] == 1
    assert ("economy", "a", "c") not in own
    assert {k: v for k, v in own.items() if k[0] == "microsoft"} == {
        ("microsoft", "a", "a"): 1, ("microsoft", "a", "c"): 1, ("microsoft", "c", "a"): 1, ("microsoft", "c", "c"): 1}
    eco = {(r.Topic, r.word_a, r.word_b): r["count"]
           for r in word_cooccurrence(df, "Title", "Topic", vocab, corpus_group="economy").collect()}
    assert eco[("microsoft", "a", "a")] == 4 and eco[("microsoft", "c", "c")] == 1 and ("microsoft", "a", "c") not in eco


def test_popularity_fixture_and_file_family(spark, scratch):
    # made-up series files for two platforms and two topics
    for platform in ("Facebook", "LinkedIn"):
        for topic in ("Economy", "Microsoft"):
            write(scratch, f"{platform}_{topic}.csv", "id,TS1,TS2,TS3\n1,12,36,48\n2,-1,-1,26\n3,1,,2\n")
    df = T.read_file_family(spark, scratch, "{platform}_{topic}.csv", platform=["Facebook", "LinkedIn"],
                            topic=["Economy", "Microsoft"])
    assert df.count() == 12
    assert {(r.platform, r.topic) for r in df.select("platform", "topic").distinct().collect()} == {
        (p, t) for p in ("Facebook", "LinkedIn") for t in ("Economy", "Microsoft")}
    typed = cast_columns(df, ["TS1", "TS2", "TS3"])
    got = {(r.id, r.total) for r in typed.filter((F.col("platform") == "Facebook") & (F.col("topic") == "Economy"))
           .select("id", series_total(typed).alias("total")).collect()}
    assert got == {("1", 96.0), ("2", 24.0), ("3", None)}
    assert [n for n, _ in T.expand_template("wire-{n:03d}.sgm", n=[1, 12])] == ["wire-001.sgm", "wire-012.sgm"]


TAGGED = (
    '<REUTERS NEWID="1"><BODY>a b c d</BODY></REUTERS>\n'
    '<REUTERS NEWID="2"><BODY>a b\nc  d</BODY></REUTERS>\n'
    '<REUTERS NEWID="3"><BODY>c d e</BODY></REUTERS>\n'
    '<REUTERS NEWID="4"><TITLE>none</TITLE></REUTERS>\n'
)


USERS = "123::F::25::4::01234\n1::M::25::4::11111\n2::F::35::7::22222\n3::M::35::7::33333\n"
MOVIES = "10::Alpha: One (1990)::Action|Drama\n20::Beta, The (1991)::Drama\n30::Gamma (1992)::Comedy\n"
RATINGS = "123::10::5::1\n123::20::3::2\n1::10::1::3\n1::20::5::4\n2::10::2::5\n3::30::4::6\n3::99::2::7\n"


def test_ratings_fixture(spark, scratch):
    users = T.read_multichar_delimited(spark, write(scratch, "users.dat", USERS),
                                       ["user_id", "gender", "age", "occupation", "zipcode"])
    movies = T.read_multichar_delimited(spark, write(scratch, "movies.dat", MOVIES), ["movie_id", "title", "genre"])
    ratings = T.read_multichar_delimited(spark, write(scratch, "ratings.dat", RATINGS),
                                         ["user_id", "movie_id", "rating", "timestamp"])
    assert movies.filter("movie_id = '10'").first().title == "Alpha: One (1990)"
    r = ratings.withColumn("rating", as_number("rating"))
    by_movie = {x.movie_id: round(x.avg_rating, 6) for x in mean_by(r, ["movie_id"], "rating").collect()}
    assert by_movie == {"20": 4.0, "30": 4.0, "10": 2.666667, "99": 2.0}
    wu = r.join(users, "user_id")
    g = {x.gender: x.avg_rating for x in mean_by(wu.filter("movie_id = '10'"), ["gender"], "rating").collect()}
    assert g == {"F": 3.5, "M": 1.0}
    by_user = {x.user_id: x.avg_rating for x in mean_by(r.join(movies, "movie_id"), ["user_id"], "rating").collect()}
    assert by_user == {"123": 4.0, "3": 4.0, "1": 3.0, "2": 2.0}
    m = item_matrix(r, "user_id", "movie_id", "rating")
    cos = {x.user_id: (round(x.score, 6), x.n_common) for x in cosine_to_target(m, "user_id", "movie_id", "rating", "123").collect()}
    assert cos == {"2": (1.0, 1), "1": (0.672673, 2)}
    mcos = {x.movie_id: round(x.score, 6) for x in cosine_to_target(m, "movie_id", "user_id", "rating", "10").collect()}
    assert mcos == {"20": 0.672673}
    pear = {x.user_id: x.pearson for x in pearson_to_target(m, "user_id", "movie_id", "rating", "123").collect()}
    assert list(pear) == ["1"] and math.isclose(pear["1"], -1.0)
    target, others = split_by_key(r, "user_id", "123")
    assert target.count() == 2 and others.count() == 5
    idx = {x.movie_id: x.label_index for x in index_labels(ratings, "movie_id").collect()}
    assert idx == {"10": 0, "20": 1, "30": 2, "99": 3}
    feats = assemble_features(r, ["rating"]).first().features
    assert len(feats) == 1


def test_tag_text_placeholder(spark):
    from sparkmine.sources.wire import tag_text

    df = spark.createDataFrame([("<BODY>x\r\ny</BODY>",), ("<TITLE>t</TITLE>",), ("<BODY></BODY>",)], "r string")
    got = [r.b for r in df.select(tag_text("r", "BODY", "No BODY found").alias("b")).collect()]
    assert got == ["x\ny", "No BODY found", ""]
