"""Programs from raw files: made-up files in the formats they read."""

import os

import pytest

from sparkmine.plans import jobs, raw_files
from sparkmine.plans.ratings import split_ratings
from sparkmine.sources.sinks import write_table
from sparkmine.sources.tables import read_table


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


@pytest.fixture()
def rating_paths(scratch):
    """Broken lines: one field too few, one too many, an empty line."""
    movies = write(scratch, "movies.dat", "10::Élan: the film (1999)::Drama|War\n11::::\nbroken\n12::a::b::c\n")
    ratings = write(scratch, "ratings.dat", "1::10::5::100\n1::10::5::100\n2::10:: 4::200\n3::11::NA::300\n3::99::3.5::400\n\n4::10::5\n")
    users = write(scratch, "users.dat", "1::F::25::3::12345\n2::::::4::\n1::M::::4::9\n")
    return movies, ratings, users


def test_rating_events(spark, scratch, rating_paths):
    got = raw_files.rating_events(spark, *rating_paths, f"{scratch}/out").orderBy("ts", "user_id").collect()
    title = "Élan: the film (1999)"
    assert [tuple(r) for r in got] == [
        (1, 10, 5.0, 100, "F", 25, 3, "12345", title, "Drama|War"), (1, 10, 5.0, 100, "F", 25, 3, "12345", title, "Drama|War"),
        (2, 10, 4.0, 200, None, None, 4, None, title, "Drama|War"), (3, 11, None, 300, None, None, None, None, None, None),
        (3, 99, 3.5, 400, None, None, None, None, None, None),
    ]
    set_apart = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out/malformed_lines").collect())
    assert set_apart == [("movies", "12::a::b::c"), ("movies", "broken"), ("ratings", ""), ("ratings", "4::10::5")]


def test_lines_are_split_once_however_many_fields_they_have(spark, scratch, rating_paths):
    frames, _ = raw_files.read_rating_files(spark, *rating_paths)
    plan = frames["raters"]._jdf.queryExecution().optimizedPlan().toString()
    parsing, _, below = plan.partition("Filter")
    assert parsing.count("split(") == 1 and below.count("split(") == 1


@pytest.mark.parametrize("lines,broken,reads", [("1::10::5::100\n1::10::5::100\n::::::\n", 0, 1), ("1::10::5::100\n1,10,5,100\n", 1, 2), ("1,10,5,100\n\n", 2, 2), ("", 0, 2)])
def test_ratings_are_read_again_only_for_broken_lines(spark, scratch, rating_paths, monkeypatch, lines, broken, reads):
    movies, _, users = rating_paths
    written = []
    monkeypatch.setattr(raw_files, "write_table", lambda df, path: written.extend(df.inputFiles()) or write_table(df, path))
    got = raw_files.rating_events(spark, movies, write(scratch, "other.dat", lines), users, f"{scratch}/out")
    assert got.count() == lines.count("\n") - broken
    set_apart = [r.table for r in spark.read.parquet(f"{scratch}/out/malformed_lines").collect()]
    assert sorted(set_apart) == ["movies"] * 2 + ["ratings"] * broken
    assert sum(path.endswith("other.dat") for path in written) == reads


def test_ratings_program_runs_from_files(spark, scratch, rating_paths):
    frames, _ = raw_files.read_rating_files(spark, *rating_paths)
    good, bad = split_ratings(frames["ratings"])
    assert (good.count(), [r.reason for r in bad.collect()]) == (4, ["not a number"])
    outputs = jobs.movie_ratings(spark, frames["ratings"], frames["raters"], frames["movies"], f"{scratch}/program", target_user=1)
    assert {r.output: r.n_rows for r in outputs.collect()}["by_movie"] == 3


def test_news_program_runs_from_files(spark, scratch):
    header = "idlink,title,headline,source,topic,publish_date,sentiment_title,sentiment_headline,facebook,googleplus,linkedin\n"
    item = '1,"say ""hi"", ok","two\r\nlines \\"," Outlet ",economy,2016-01-02T03:04:00,0.5,-0.25,7,-1,x\n'
    write(scratch, "news.csv", header + item + item)
    write(scratch, "Facebook_Economy.csv", "idlink,TS2,TS10,TS1\n1,5,,-1\n2,1,2,3\n")
    write(scratch, "LinkedIn_Economy.csv", "idlink,TS2,TS10,TS1\n1,0,1,0\n")
    rows = {(r.idlink, r.platform): r for r in raw_files.news_series(spark, scratch, f"{scratch}/out").collect()}
    assert rows.keys() == {(1, "Facebook"), (2, "Facebook"), (1, "LinkedIn")} and rows[1, "Facebook"].series == [-1, 5, None]
    assert (rows[1, "LinkedIn"].title, rows[1, "LinkedIn"].headline, rows[1, "LinkedIn"].source) == ('say "hi", ok', 'two\r\nlines \\', " Outlet ")
    assert rows[2, "Facebook"].title is None and str(rows[1, "LinkedIn"].publish_date) == "2016-01-02 03:04:00"
    outputs = jobs.news_analysis(spark, *raw_files.read_news_files(spark, scratch), f"{scratch}/program")
    assert {r.output: r.n_rows for r in outputs.collect()}["Facebook_by_hour"] == 2


def test_a_file_with_other_columns_is_refused(spark, scratch):
    write(scratch, "7.txt", "reading_date;voltage\n1/1/2007;240\n")
    with pytest.raises(Exception, match="(?i)header"):
        raw_files.meter_profiles(spark, scratch, f"{scratch}/out")


def test_exports_are_never_overwritten(spark, sf0001, scratch):
    articles = read_table(spark, sf0001, "articles")
    back = raw_files.export_articles(spark, articles, f"{scratch}/csv")
    with pytest.raises(Exception, match="(?i)exists"):
        raw_files.export_articles(spark, articles.limit(0), f"{scratch}/csv")
    assert back.count() == articles.count()
    outputs = jobs.space_articles(spark, back, f"{scratch}/program")
    assert outputs.filter("output = 'title_words'").first().n_rows > 10
