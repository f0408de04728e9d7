"""Rating analytics: typed ratings, mean ratings by movie, user and rater
attributes, the user-by-movie matrix, genre summaries, label indexes and
cosine / Pearson similarity of users and movies.

A rating counts when its text, trimmed of white space, reads as a decimal
number; NULL, empty or other text ("NA", "?", "x") is no rating.  Orphan ids
are kept unless a query joins a dimension table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.parse import as_number, trim_space
from sparkmine.operators.aggregate import mean_by
from sparkmine.operators.joins import join_dimension
from sparkmine.operators.ranking import dense_index, sort_in_parts, top_k_per_group
from sparkmine.operators.similarity import (
    all_pairs_cosine,
    cosine_to_target,
    item_matrix,
    pearson_to_target,
    top_similar,
)
from sparkmine.session import work_path
from sparkmine.sources.sinks import write_bucketed, write_with_quarantine
from sparkmine.sources.tables import read_table

TARGET_USER = 123
TARGET_MOVIE = 10


# ---------------------------------------------------------------- typing


def with_rating_value(ratings: DataFrame) -> DataFrame:
    """Add ``rating_value``: the rating as a double, NULL when it is no rating."""
    return ratings.withColumn("rating_value", as_number("rating"))


def split_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed ratings and the quarantine of rows without a valid rating.

    Every input row lands in exactly one of the two.  The quarantine keeps the
    raw row and a reason.
    """
    typed = with_rating_value(ratings)
    good = typed.filter(F.col("rating_value").isNotNull()).select(
        "user_id", "movie_id", F.col("rating_value").alias("rating"), "ts",
        F.timestamp_seconds("ts").alias("rated_at"),
    )
    reason = (
        F.when(F.col("rating").isNull(), F.lit("missing rating"))
        .when(trim_space("rating") == "", F.lit("empty rating"))
        .otherwise(F.lit("not a number"))
    )
    bad = typed.filter(F.col("rating_value").isNull()).select(
        "user_id", "movie_id", "rating", "ts", reason.alias("reason")
    )
    return good, bad


def ratings_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with a valid rating, typed: the rating as a double and its time as a UTC timestamp.

    Written as a table, with the rows without a valid rating in a quarantine beside it.
    """
    return write_with_quarantine(*split_ratings(read_table(spark, base_dir, "ratings")), work_path(spark, "ratings"))


def ratings_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows without a valid rating, raw, with the reason they were set apart."""
    _, bad = split_ratings(read_table(spark, base_dir, "ratings"))
    return bad


def tasks_for(ratings: DataFrame, rows_per_task: int = 250_000) -> int:
    """How many tasks share the ratings if each takes about ``rows_per_task`` of them."""
    return ratings.count() // rows_per_task + 1


def dealt_by_user(ratings: DataFrame, rows_per_task: int = 250_000) -> DataFrame:
    """The ratings hashed by user into as many partitions as their number asks for.

    Groupings and joins by user, and by user and more, then need no other shuffle, and the memory
    of a task stays the same however many ratings there are and however large their files are.
    """
    return ratings.repartition(tasks_for(ratings, rows_per_task), "user_id")


def with_movie_columns(ratings: DataFrame, movies: DataFrame, rows_per_task: int = 250_000) -> DataFrame:
    """Ratings of known movies with the columns of ``movies``, dealt by user.

    The movies are sent to every task, so the ratings stay where they are and means by user, and by user and genre,
    are complete there.  Neither memory nor shuffles grow with the length of the genre texts.
    """
    return join_dimension(dealt_by_user(ratings, rows_per_task), F.broadcast(movies), "movie_id")


# ---------------------------------------------------------------- means


def _rated(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_rating_value(read_table(spark, base_dir, "ratings"))


def avg_rating_by_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating per movie over all ratings (no join, no minimum count), highest first."""
    return mean_by(_rated(spark, base_dir), ["movie_id"], "rating_value")


def _by_rater_attribute(spark: SparkSession, base_dir: str, attribute: str) -> DataFrame:
    raters = read_table(spark, base_dir, "raters").select("user_id", attribute)
    joined = join_dimension(_rated(spark, base_dir), raters, "user_id")
    return mean_by(joined, ["movie_id", attribute], "rating_value")


def avg_rating_by_movie_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating per movie and raw rater gender; ratings of unknown users drop out."""
    return _by_rater_attribute(spark, base_dir, "gender")


def avg_rating_by_movie_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating per movie and rater age-band code; ratings of unknown users drop out."""
    return _by_rater_attribute(spark, base_dir, "age")


def avg_rating_by_movie_occupation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating per movie and rater occupation code; ratings of unknown users drop out."""
    return _by_rater_attribute(spark, base_dir, "occupation")


def _with_movies(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return with_movie_columns(_rated(spark, base_dir), read_table(spark, base_dir, "movies").select("movie_id", *cols))


def avg_rating_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating per user over movies present in the movie table, highest first."""
    return mean_by(_with_movies(spark, base_dir), ["user_id"], "rating_value")


def avg_rating_by_user_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating per user and whole genre string ("Action|Drama" is one group)."""
    means = mean_by(_with_movies(spark, base_dir, "genres"), ["user_id", "genres"], "rating_value", ordered=False)
    order = [F.col("avg_rating").desc_nulls_last(), F.col("user_id").asc_nulls_first(), F.col("genres").asc_nulls_first()]
    return sort_in_parts(means, order, tasks_for(read_table(spark, base_dir, "ratings")))


def single_genres(genres: str = "genres") -> Column:
    """The distinct non-empty genres of a text like "Action|Drama"."""
    return F.array_distinct(F.filter(F.split(F.col(genres), r"\|"), lambda g: g != F.lit("")))


def _by_user_and_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and single genre, the mean and number of the valid ratings of known movies, and their sum as ``total``."""
    rated = _with_movies(spark, base_dir, "genres").filter(F.col("rating_value").isNotNull())
    return rated.select("user_id", "rating_value", F.explode(single_genres()).alias("genre")).groupBy("user_id", "genre").agg(
        F.avg("rating_value").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings"), F.sum("rating_value").alias("total")
    )


def avg_rating_by_user_single_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating per user and single genre, each movie's genre list split on "|"."""
    means = _by_user_and_genre(spark, base_dir).drop("total")
    order = [F.col("avg_rating").desc(), F.col("user_id").asc(), F.col("genre").asc()]
    return sort_in_parts(means, order, tasks_for(read_table(spark, base_dir, "ratings")))


def user_genre_preference(spark: SparkSession, base_dir: str, min_ratings: int = 5) -> DataFrame:
    """Each user's favourite single genre: the highest mean rating over at least 5 valid ratings.

    Ties go by more ratings, then genre name.  Users are ranked where their
    ratings are, without another shuffle.
    """
    per_genre = _by_user_and_genre(spark, base_dir).filter(F.col("n_ratings") >= min_ratings)
    order = [F.round("avg_rating", 12).desc(), F.col("n_ratings").desc(), F.col("genre").asc()]
    return top_k_per_group(per_genre, ["user_id"], order, 1).select("user_id", "genre", "avg_rating", "n_ratings")


def genre_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per single genre: valid ratings, their mean, and the distinct users and movies behind them.

    Users are counted from their means by genre and movies from the movie table, so no task keeps a set of either.
    """
    by_genre = _by_user_and_genre(spark, base_dir).groupBy("genre").agg(
        F.sum("n_ratings").alias("n_ratings"), (F.sum("total") / F.sum("n_ratings")).alias("avg_rating"), F.count("user_id").alias("n_users")
    )
    rated = _rated(spark, base_dir).filter(F.col("rating_value").isNotNull()).select("movie_id").distinct()
    genres = read_table(spark, base_dir, "movies").select("movie_id", F.explode(single_genres()).alias("genre")).distinct()
    n_movies = genres.join(rated, "movie_id", "left_semi").groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))
    return by_genre.join(n_movies, "genre").select("genre", "n_ratings", "avg_rating", "n_users", "n_movies").orderBy(F.col("n_ratings").desc(), "genre")


# ---------------------------------------------------------------- matrix and similarity


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """The sparse user-by-movie matrix: the mean of each pair's valid ratings."""
    return item_matrix(with_rating_value(ratings), "user_id", "movie_id", "rating_value", ts="ts")


def user_movie_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (user, movie) with a valid rating: mean, count and latest ts.

    Written as a table in as many buckets by user as the session has shuffle partitions, so that joins of
    the matrix by user, with itself too, read it without a shuffle.  One shuffle serves the means and the buckets.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_path(spark, "user_movie_matrix")
    matrix = rating_matrix(read_table(spark, base_dir, "ratings").repartition(buckets, "user_id"))
    return write_bucketed(matrix, path, "user_id", buckets, path.rsplit("/", 1)[1].replace("-", "_"))


def sharing_with(ratings: DataFrame, entity: str, via: str, target: int) -> DataFrame:
    """The ratings whose ``via`` the target has rated (or was rated by): all that a comparison with it reads."""
    vias = ratings.filter(F.col(entity) == target).select(via)
    return ratings.join(F.broadcast(vias) if entity == "user_id" else vias, via, "left_semi")


def similar_users(ratings: DataFrame, target: int = TARGET_USER, k: int = 20, min_common: int = 1) -> DataFrame:
    matrix = rating_matrix(sharing_with(dealt_by_user(ratings), "user_id", "movie_id", target))
    scored = cosine_to_target(matrix, "user_id", "movie_id", "rating", target, min_common, small_target=True)
    return top_similar(scored, "user_id", "score", k)


def similar_movies(ratings: DataFrame, target: int = TARGET_MOVIE, k: int = 20, min_common: int = 1) -> DataFrame:
    matrix = rating_matrix(sharing_with(dealt_by_user(ratings), "movie_id", "user_id", target))
    scored = cosine_to_target(matrix, "movie_id", "user_id", "rating", target, min_common)
    return top_similar(scored, "movie_id", "score", k)


def similar_users_by_pearson(ratings: DataFrame, target: int = TARGET_USER, k: int = 5) -> DataFrame:
    matrix = rating_matrix(sharing_with(dealt_by_user(ratings), "user_id", "movie_id", target))
    scored = pearson_to_target(matrix, "user_id", "movie_id", "rating", target, small_target=True)
    return top_similar(scored, "user_id", "pearson", k)


def similar_users_cosine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 users whose ratings are most cosine-similar to user 123 over co-rated movies."""
    return similar_users(read_table(spark, base_dir, "ratings"))


def similar_movies_cosine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 movies whose ratings are most cosine-similar to movie 10 over shared raters."""
    return similar_movies(read_table(spark, base_dir, "ratings"))


def similar_users_pearson(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 users whose ratings correlate most with user 123's over co-rated movies."""
    return similar_users_by_pearson(read_table(spark, base_dir, "ratings"))


def user_pairs_cosine(spark: SparkSession, base_dir: str, min_common: int = 20) -> DataFrame:
    """Cosine similarity of every pair of users sharing at least 20 rated movies."""
    matrix = rating_matrix(read_table(spark, base_dir, "ratings"))
    pairs = all_pairs_cosine(matrix, "user_id", "movie_id", "rating", min_common)
    return pairs.select(F.col("a").alias("user_a"), F.col("b").alias("user_b"), "score", "n_common")


def movie_pairs_cosine(spark: SparkSession, base_dir: str, min_common: int = 20) -> DataFrame:
    """Cosine similarity of every pair of movies rated by at least 20 common users."""
    matrix = rating_matrix(read_table(spark, base_dir, "ratings"))
    pairs = all_pairs_cosine(matrix, "movie_id", "user_id", "rating", min_common)
    return pairs.select(F.col("a").alias("movie_a"), F.col("b").alias("movie_b"), "score", "n_common")


def movie_neighbours_cosine(spark: SparkSession, base_dir: str, k: int = 20, min_common: int = 20) -> DataFrame:
    """For every movie, its k most cosine-similar movies among those with at least 20 common raters.

    Pair scores come from the all-pairs computation, which runs once; each pair is
    turned both ways and ranked per movie with a group limit that keeps at
    most k rows per movie and task before the shuffle.  Ties go by n_common
    descending, then neighbour id.
    """
    pairs = movie_pairs_cosine(spark, base_dir, min_common)
    ways = [F.struct(F.col(a).alias("movie_id"), F.col(b).alias("neighbour_id")) for a, b in (("movie_a", "movie_b"), ("movie_b", "movie_a"))]
    both = pairs.select(F.explode(F.array(*ways)).alias("way"), "score", "n_common").select("way.*", "score", "n_common")
    order = [F.round("score", 12).desc(), F.col("n_common").desc(), F.col("neighbour_id").asc()]
    ranked = top_k_per_group(both, ["movie_id"], order, k)
    return ranked.select("movie_id", F.col("rank").cast("int"), "neighbour_id", "score", "n_common")


# ---------------------------------------------------------------- indexes and sketches


def movie_label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """0-based index of movie ids by rating-row count, most rated first.

    Ties go by the id written as decimal text, in string order ("10" before
    "9"), as a frequency-ordered string indexer does.
    """
    counts = read_table(spark, base_dir, "ratings").groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rows"))
    indexed = dense_index(counts, [F.col("n_rows").desc(), F.col("movie_id").cast("string").asc()], "label_index")
    return indexed.select("movie_id", "label_index", "n_rows")


def movie_distinct_raters_approx(spark: SparkSession, base_dir: str, log_registers: int = 12) -> DataFrame:
    """Approximate distinct raters per movie with a HyperLogLog sketch of 2^``log_registers`` registers (12: about 1.6 % error).

    Sketches merge map-side, so a movie with a huge audience costs one small
    sketch per task, and repeated rows cannot inflate the estimate.
    """
    ratings = read_table(spark, base_dir, "ratings")
    return ratings.groupBy("movie_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_registers)).alias("n_users_approx"))


# ---------------------------------------------------------------- results stated in SQL

_RATING_VALUE_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace(rating, '^\\s+|\\s+$', '', 'g'), "
    "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
    "THEN CAST(regexp_replace(rating, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)
_VALID = f"WITH r AS (SELECT *, {_RATING_VALUE_SQL} AS rating_value FROM ratings)\n"

RATINGS_TYPED_SQL = _VALID + """
SELECT user_id, movie_id, rating_value AS rating, ts, make_timestamp(ts * 1000000) AS rated_at
FROM r WHERE rating_value IS NOT NULL
"""

AVG_RATING_BY_MOVIE_SQL = _VALID + """
SELECT movie_id, avg(rating_value) AS avg_rating, count(rating_value) AS n_ratings
FROM r GROUP BY movie_id ORDER BY avg_rating DESC NULLS LAST, movie_id
"""


def _attribute_sql(attribute: str) -> str:
    return _VALID + f"""
SELECT r.movie_id, u.{attribute}, avg(rating_value) AS avg_rating, count(rating_value) AS n_ratings
FROM r JOIN raters u ON r.user_id = u.user_id
GROUP BY r.movie_id, u.{attribute} ORDER BY avg_rating DESC NULLS LAST, 1, 2
"""


AVG_RATING_BY_MOVIE_GENDER_SQL = _attribute_sql("gender")
AVG_RATING_BY_MOVIE_AGE_SQL = _attribute_sql("age")
AVG_RATING_BY_MOVIE_OCCUPATION_SQL = _attribute_sql("occupation")

AVG_RATING_BY_USER_SQL = _VALID + """
SELECT r.user_id, avg(rating_value) AS avg_rating, count(rating_value) AS n_ratings
FROM r JOIN movies m ON r.movie_id = m.movie_id
GROUP BY r.user_id ORDER BY avg_rating DESC NULLS LAST, 1
"""

AVG_RATING_BY_USER_GENRE_SQL = _VALID + """
SELECT r.user_id, m.genres, avg(rating_value) AS avg_rating, count(rating_value) AS n_ratings
FROM r JOIN movies m ON r.movie_id = m.movie_id
GROUP BY r.user_id, m.genres ORDER BY avg_rating DESC NULLS LAST, 1, 2
"""

_SINGLE_GENRES = _VALID + """,
g AS (
  SELECT r.user_id, r.movie_id, r.rating_value, unnest(list_distinct(list_filter(string_split(m.genres, '|'), lambda x: x <> ''))) AS genre
  FROM r JOIN movies m ON r.movie_id = m.movie_id
  WHERE r.rating_value IS NOT NULL AND m.genres IS NOT NULL
)
"""

AVG_RATING_BY_USER_SINGLE_GENRE_SQL = _SINGLE_GENRES + """
SELECT user_id, genre, avg(rating_value) AS avg_rating, count(*) AS n_ratings
FROM g GROUP BY user_id, genre ORDER BY avg_rating DESC, user_id, genre
"""

GENRE_RATING_SUMMARY_SQL = _SINGLE_GENRES + """
SELECT genre, count(*) AS n_ratings, avg(rating_value) AS avg_rating,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM g GROUP BY genre ORDER BY n_ratings DESC, genre
"""

_MATRIX = _VALID + """,
um AS (
  SELECT user_id, movie_id, avg(rating_value) AS rating, count(*) AS n_ratings, max(ts) AS last_ts
  FROM r WHERE rating_value IS NOT NULL GROUP BY user_id, movie_id
)
"""

USER_MOVIE_MATRIX_SQL = _MATRIX + "SELECT * FROM um"


def _target_cosine_sql(entity: str, via: str, target: int, k: int) -> str:
    return _MATRIX + f""",
t AS (SELECT {via}, rating AS y FROM um WHERE {entity} = {target}),
s AS (
  SELECT o.{entity}, sum(o.rating * t.y) / sqrt(sum(o.rating * o.rating) * sum(t.y * t.y)) AS score,
         count(*) AS n_common
  FROM um o JOIN t ON o.{via} = t.{via}
  WHERE o.{entity} <> {target}
  GROUP BY o.{entity}
)
SELECT CAST(row_number() OVER (ORDER BY round(score, 12) DESC, n_common DESC, {entity}) AS INTEGER) AS rank,
       {entity}, score, n_common
FROM s WHERE score IS NOT NULL AND NOT isnan(score)
ORDER BY rank LIMIT {k}
"""


SIMILAR_USERS_COSINE_SQL = _target_cosine_sql("user_id", "movie_id", TARGET_USER, 20)
SIMILAR_MOVIES_COSINE_SQL = _target_cosine_sql("movie_id", "user_id", TARGET_MOVIE, 20)

SIMILAR_USERS_PEARSON_SQL = _MATRIX + f""",
t AS (SELECT movie_id, rating AS y FROM um WHERE user_id = {TARGET_USER}),
s AS (
  SELECT o.user_id, corr(o.rating, t.y) AS pearson, count(*) AS n_common,
         var_pop(o.rating) AS vx, var_pop(t.y) AS vy
  FROM um o JOIN t ON o.movie_id = t.movie_id
  WHERE o.user_id <> {TARGET_USER}
  GROUP BY o.user_id
)
SELECT CAST(row_number() OVER (ORDER BY round(pearson, 12) DESC, n_common DESC, user_id) AS INTEGER) AS rank,
       user_id, pearson, n_common
FROM s WHERE n_common >= 2 AND vx > 0 AND vy > 0
ORDER BY rank LIMIT 5
"""


def _pairs_cosine_sql(entity: str, via: str, a: str, b: str) -> str:
    return _MATRIX + f"""
SELECT x.{entity} AS {a}, y.{entity} AS {b},
       sum(x.rating * y.rating) / sqrt(sum(x.rating * x.rating) * sum(y.rating * y.rating)) AS score,
       count(*) AS n_common
FROM um x JOIN um y ON x.{via} = y.{via} AND x.{entity} < y.{entity}
GROUP BY 1, 2 HAVING count(*) >= 20
"""


USER_PAIRS_COSINE_SQL = _pairs_cosine_sql("user_id", "movie_id", "user_a", "user_b")
MOVIE_PAIRS_COSINE_SQL = _pairs_cosine_sql("movie_id", "user_id", "movie_a", "movie_b")

MOVIE_LABEL_INDEX_SQL = """
SELECT movie_id, row_number() OVER (ORDER BY n_rows DESC, CAST(movie_id AS VARCHAR)) - 1 AS label_index, n_rows
FROM (SELECT movie_id, count(*) AS n_rows FROM ratings GROUP BY movie_id)
"""

MOVIE_NEIGHBOURS_COSINE_SQL = (
    "WITH p AS (SELECT * FROM (" + MOVIE_PAIRS_COSINE_SQL + ")),\n"
    + """b AS (SELECT movie_a AS movie_id, movie_b AS neighbour_id, score, n_common FROM p
      UNION ALL SELECT movie_b, movie_a, score, n_common FROM p),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(score, 12) DESC, n_common DESC, neighbour_id)
                 AS INTEGER) AS rank FROM b)
SELECT movie_id, rank, neighbour_id, score, n_common FROM r WHERE rank <= 20
"""
)

USER_GENRE_PREFERENCE_SQL = _SINGLE_GENRES + """,
s AS (SELECT user_id, genre, avg(rating_value) AS avg_rating, count(*) AS n_ratings FROM g GROUP BY 1, 2 HAVING count(*) >= 5),
best AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(avg_rating, 12) DESC, n_ratings DESC, genre) AS rn FROM s)
SELECT user_id, genre, avg_rating, n_ratings FROM best WHERE rn = 1
"""
