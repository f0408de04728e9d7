import pytest
from pyspark.sql import functions as F

from sparkmine.operators.ranking import sort_in_parts
from sparkmine.plans import ratings as R
from tests.oracle import assert_same, duckdb_over

CASES = [
    (R.ratings_typed, R.RATINGS_TYPED_SQL),
    (R.avg_rating_by_movie, R.AVG_RATING_BY_MOVIE_SQL),
    (R.avg_rating_by_movie_gender, R.AVG_RATING_BY_MOVIE_GENDER_SQL),
    (R.avg_rating_by_movie_age, R.AVG_RATING_BY_MOVIE_AGE_SQL),
    (R.avg_rating_by_movie_occupation, R.AVG_RATING_BY_MOVIE_OCCUPATION_SQL),
    (R.avg_rating_by_user, R.AVG_RATING_BY_USER_SQL),
    (R.avg_rating_by_user_genre, R.AVG_RATING_BY_USER_GENRE_SQL),
    (R.avg_rating_by_user_single_genre, R.AVG_RATING_BY_USER_SINGLE_GENRE_SQL),
    (R.genre_rating_summary, R.GENRE_RATING_SUMMARY_SQL),
    (R.user_movie_matrix, R.USER_MOVIE_MATRIX_SQL),
    (R.similar_users_cosine, R.SIMILAR_USERS_COSINE_SQL),
    (R.similar_movies_cosine, R.SIMILAR_MOVIES_COSINE_SQL),
    (R.similar_users_pearson, R.SIMILAR_USERS_PEARSON_SQL),
    (R.user_pairs_cosine, R.USER_PAIRS_COSINE_SQL),
    (R.movie_pairs_cosine, R.MOVIE_PAIRS_COSINE_SQL),
    (R.movie_label_index, R.MOVIE_LABEL_INDEX_SQL),
    (R.movie_neighbours_cosine, R.MOVIE_NEIGHBOURS_COSINE_SQL),
    (R.user_genre_preference, R.USER_GENRE_PREFERENCE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duckdb_over(sf001), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), duckdb_over(odd_dir), sql)


def test_typed_and_quarantine_partition_the_input(spark, sf001):
    good, bad = R.split_ratings(spark.read.parquet(f"{sf001}/ratings.parquet"))
    total = spark.read.parquet(f"{sf001}/ratings.parquet").count()
    assert good.count() + bad.count() == total
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"missing rating", "empty rating", "not a number"}


def test_distinct_raters_approx_within_error(spark, sf001):
    from pyspark.sql import functions as F

    exact = (
        spark.read.parquet(f"{sf001}/ratings.parquet")
        .groupBy("movie_id").agg(F.count_distinct("user_id").alias("exact"))
    )
    got = R.movie_distinct_raters_approx(spark, sf001).join(exact, "movie_id").collect()
    assert got
    ok = [abs(r.n_users_approx - r.exact) <= max(0.05 * r.exact, 10) for r in got]
    assert sum(ok) / len(ok) >= 0.95


def test_pairs_salting_matches_unsalted(spark):
    from sparkmine.operators.similarity import all_pairs_cosine

    rows = [(u, m, float((u * 7 + m * 3) % 5 + 1)) for u in range(1, 40) for m in range(1, 30) if (u + m) % 3]
    rows += [(u, 999, 3.0) for u in range(1, 40)]  # one via rated by everyone
    df = spark.createDataFrame(rows, "e long, v long, x double")
    salted = {(r.a, r.b): (r.score, r.n_common) for r in all_pairs_cosine(df, "e", "v", "x", 5, block_rows=4).collect()}
    plain = {(r.a, r.b): (r.score, r.n_common) for r in all_pairs_cosine(df, "e", "v", "x", 5, block_rows=10**6).collect()}
    assert salted.keys() == plain.keys() and len(plain) > 100
    for k, (s, n) in plain.items():
        assert salted[k][1] == n and abs(salted[k][0] - s) < 1e-12


def test_tasks_hold_no_more_ratings_when_there_are_more(spark):
    for n in (3_000, 30_000):
        rows = spark.range(n).select((F.col("id") % 1000).alias("user_id"), "id")
        sizes = [r["count"] for r in R.dealt_by_user(rows, rows_per_task=300).groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == n and max(sizes) < 1200


def test_ratings_of_one_movie_by_most_users_are_spread_over_tasks(spark):
    # Nearly all ratings are of movie 1, which the target has rated too.
    ratings = spark.range(4_000).selectExpr("id AS user_id", "IF(id % 50 = 7, 2L, 1L) AS movie_id", "'3' AS rating", "id AS ts")
    shared = R.sharing_with(R.dealt_by_user(ratings, rows_per_task=400), "user_id", "movie_id", 5)
    sizes = [r["count"] for r in shared.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3_920 and max(sizes) < 800


def test_users_ratings_with_genres_meet_in_tasks_of_bounded_size(spark):
    movies = spark.createDataFrame([(1, "Action|Drama"), (2, None)], "movie_id long, genres string")
    for n in (3_000, 30_000):
        rows = spark.range(n).selectExpr("id % 1000 AS user_id", "id % 3 AS movie_id")
        placed = R.with_movie_columns(rows, movies, rows_per_task=300).withColumn("task", F.spark_partition_id())
        sizes = [r["count"] for r in placed.groupBy("task").count().collect()]
        assert sum(sizes) == n * 2 // 3 and max(sizes) < 1200
        assert placed.groupBy("user_id").agg(F.count_distinct("task").alias("tasks")).filter("tasks > 1").count() == 0


def test_sorting_in_parts_gives_the_whole_order(spark):
    rows = spark.range(5_000).selectExpr("IF(id % 11 = 0, NULL, id * 37 % 101) AS v", "id")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = sort_in_parts(rows, order, 7)
    assert got.rdd.getNumPartitions() == 7
    assert got.collect() == rows.orderBy(*order).collect()


def test_movie_neighbours_compare_movies_once(spark, scratch):
    rows = [(user, movie, str(1 + (user * movie) % 5), 0) for user in range(25) for movie in range(1, 5)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating string, ts long").write.parquet(f"{scratch}/ratings.parquet")
    near = R.movie_neighbours_cosine(spark, scratch)
    assert near._jdf.queryExecution().executedPlan().toString().count("MapGroupsInArrow") == 1
    assert {(r.movie_id, r.neighbour_id) for r in near.collect()} == {(a, b) for a in range(1, 5) for b in range(1, 5) if a != b}
