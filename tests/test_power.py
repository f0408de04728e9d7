import pytest

from sparkmine.plans import power as P
from tests.oracle import assert_same, duckdb_over

CASES = [
    (P.power_readings_typed, P.POWER_READINGS_TYPED_SQL),
    (P.power_column_summary, P.POWER_COLUMN_SUMMARY_SQL),
    (P.power_column_summary_skip_missing, P.POWER_COLUMN_SUMMARY_SKIP_MISSING_SQL),
    (P.power_minmax_scaled, P.POWER_MINMAX_SCALED_SQL),
    (P.power_correlation_matrix, P.POWER_CORRELATION_MATRIX_SQL),
    (P.power_daily_by_meter, P.POWER_DAILY_BY_METER_SQL),
    (P.power_quality_by_meter, P.POWER_QUALITY_BY_METER_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duckdb_over(sf001), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), duckdb_over(odd_dir), sql)


def test_profile_of_small_readings(spark):
    from sparkmine.operators.aggregate import describe_columns
    from sparkmine.operators.scaling import min_max_scale

    # made-up readings with a missing row
    raw = spark.createDataFrame(
        [(1, "4.0", "0.0", "240.0", "16.0"), (2, "?", "?", "?", ""), (3, "2.0", "0.0", "120.0", "4.0")],
        "row_id long, a string, b string, c string, d string",
    )
    filled = P.parse_measures(raw, ["a", "b", "c", "d"], fill=0.0)
    stats = {r.column: r for r in describe_columns(filled, ["a", "b", "c", "d"]).collect()}
    assert stats["a"]["count"] == 3 and stats["a"].mean == 2 and stats["a"].stddev == 2
    assert abs(stats["d"].stddev - 8.326664) < 1e-6
    scaled = {r.row_id: r for r in min_max_scale(filled, ["a", "b", "c", "d"], ["row_id"]).collect()}
    assert (scaled[1].scaled_a, scaled[2].scaled_a, scaled[3].scaled_a) == (1.0, 0.0, 0.5)
    assert scaled[2].scaled_b == 0.5 and scaled[3].scaled_d == 0.25


def test_typed_and_quarantine_partition_the_input(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/power_readings.parquet")
    good, bad = P.split_readings(raw)
    assert good.count() + bad.count() == raw.count()
