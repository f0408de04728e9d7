"""Cross-checks against MLlib and properties that must hold for any input."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkmine.operators.ranking import index_labels
from sparkmine.operators.scaling import correlation_matrix, min_max_scale
from sparkmine.operators.words import word_count
from sparkmine.plans import power as P
from sparkmine.plans import ratings as R


def test_min_max_scale_agrees_with_mllib(spark, sf001):
    from pyspark.ml.feature import MinMaxScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    df = P.parse_measures(spark.read.parquet(f"{sf001}/power_readings.parquet"), P.MAIN_MEASURES, fill=0.0)
    df = df.withColumn("rid", F.monotonically_increasing_id()).cache()
    ours = {r.rid: [r[f"scaled_{c}"] for c in P.MAIN_MEASURES] for r in min_max_scale(df, P.MAIN_MEASURES, ["rid"]).collect()}
    vec = VectorAssembler(inputCols=P.MAIN_MEASURES, outputCol="v").transform(df)
    model = MinMaxScaler(inputCol="v", outputCol="s").fit(vec)
    theirs = {r.rid: r.s for r in model.transform(vec).select("rid", vector_to_array("s").alias("s")).collect()}
    assert ours.keys() == theirs.keys()
    for k, v in ours.items():
        assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(v, theirs[k]))


def test_index_labels_agrees_with_string_indexer(spark, sf001):
    from pyspark.ml.feature import StringIndexer

    df = spark.read.parquet(f"{sf001}/ratings.parquet").select(F.col("movie_id").cast("string").alias("m"))
    ours = {r.m: r.label_index for r in index_labels(df, "m").collect()}
    model = StringIndexer(inputCol="m", outputCol="i", stringOrderType="frequencyDesc").fit(df)
    theirs = {label: i for i, label in enumerate(model.labels)}
    assert ours == theirs


def test_correlation_agrees_with_mllib(spark, sf001):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    df = P.parse_measures(spark.read.parquet(f"{sf001}/power_readings.parquet"), P.MAIN_MEASURES)
    complete = df.dropna(subset=P.MAIN_MEASURES)
    ours = {(r.column_a, r.column_b): r.pearson for r in correlation_matrix(complete, P.MAIN_MEASURES).collect()}
    vec = VectorAssembler(inputCols=P.MAIN_MEASURES, outputCol="v").transform(complete)
    m = Correlation.corr(vec, "v").first()[0].toArray()
    for i, a in enumerate(P.MAIN_MEASURES):
        for j, b in enumerate(P.MAIN_MEASURES):
            assert math.isclose(ours[(a, b)], m[i][j], abs_tol=1e-9)


def test_cosine_is_symmetric_and_bounded(spark, sf001):
    pairs = R.movie_pairs_cosine(spark, sf001, min_common=5).collect()
    assert pairs and all(r.movie_a < r.movie_b and 0 < r.score <= 1 + 1e-12 for r in pairs)


texts = st.lists(st.text(alphabet="ab .", max_size=12) | st.none(), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(texts, st.integers(min_value=1, max_value=7))
def test_word_count_does_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(t,) for t in rows], "title string")
    one = sorted(map(tuple, word_count(df.coalesce(1), "title").collect()))
    many = sorted(map(tuple, word_count(df.repartition(parts), "title").collect()))
    expected = {}
    for t in rows:
        for w in (t.split(" ") if t is not None else []):
            expected[w] = expected.get(w, 0) + 1
    assert one == many == sorted(expected.items())


def test_connected_components_on_a_long_chain(spark):
    from sparkmine.operators.graph import connected_components

    # a chain 1-2-...-40 numbered so the minimum sits in the middle, plus a separate pair and a lone node
    order = list(range(20, 0, -1)) + list(range(21, 41))
    edges = [(a, b) for a, b in zip(order, order[1:])] + [(100, 101)]
    nodes = spark.createDataFrame([(i,) for i in list(range(1, 41)) + [100, 101, 200]], "id long")
    comp = {r.id: r.component for r in connected_components(nodes, spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert all(comp[i] == 1 for i in range(1, 41)) and comp[100] == comp[101] == 100 and comp[200] == 200
