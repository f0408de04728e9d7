import os

import pyarrow.parquet as pq
import pytest

from sparkmine.streaming import news_stream, power_stream, ratings_stream
from tests.oracle import assert_same, duckdb_over

DAILY_SQL = """
WITH r AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(rating, '^\\s+|\\s+$', '', 'g'),
                   '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(rating) AS DOUBLE) END AS v FROM ratings)
SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS day, count(*) AS n_rows, count(v) AS n_valid,
       avg(v) AS avg_rating, count(DISTINCT movie_id) AS n_movies
FROM r GROUP BY 1
"""

MOVIE_SQL = """
WITH r AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(rating, '^\\s+|\\s+$', '', 'g'),
                   '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(rating) AS DOUBLE) END AS v FROM ratings)
SELECT movie_id, avg(v) AS avg_rating, count(v) AS n_ratings FROM r WHERE v IS NOT NULL GROUP BY 1
"""

WORDS_SQL = """
SELECT topic, w AS word, count(*) AS count
FROM (SELECT topic, unnest(string_split(title, ' ')) AS w FROM news WHERE title IS NOT NULL) GROUP BY 1, 2
"""

_NUM = "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim({c}) AS DOUBLE) END"
HOURLY_SQL = f"""
WITH d AS (SELECT DISTINCT ON (meter_id, reading_date, reading_time) meter_id,
                  try_strptime(reading_date || ' ' || reading_time, '%d/%m/%Y %H:%M:%S') AS at_,
                  {_NUM.replace('{c}', 'global_active_power')} AS ap, {_NUM.replace('{c}', 'voltage')} AS v
           FROM power_readings)
SELECT meter_id, date_trunc('hour', at_) AS hour_start, count(*) AS n_readings,
       avg(ap) AS avg_active_power, avg(v) AS avg_voltage
FROM d WHERE at_ IS NOT NULL GROUP BY 1, 2
"""


def split_table(src_dir, name, dest_dir, n_files):
    """Copy a table as a folder of ``n_files`` files in table order, oldest first."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    folder = f"{dest_dir}/{name}.parquet"
    os.makedirs(folder)
    step = -(-table.num_rows // n_files)
    paths = []
    for i in range(n_files):
        p = f"{folder}/part-{i:05d}.parquet"
        pq.write_table(table.slice(i * step, step), p)
        os.utime(p, (1_000_000 + i, 1_000_000 + i))
        paths.append(p)
    return folder, paths


CASES = [
    ("ratings", ratings_stream.run_movie_avg_rating_stream, MOVIE_SQL),
    ("ratings", ratings_stream.run_daily_ratings_stream, DAILY_SQL),
    ("news", news_stream.run_news_topic_words_stream, WORDS_SQL),
    ("power_readings", power_stream.run_power_hourly_stream, HOURLY_SQL),
]


@pytest.mark.parametrize("table,run,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_matches_batch_across_restart(spark, sf001, scratch, table, run, sql):
    """Feed half the files, stop, feed the rest: the final table equals the batch result."""
    staged = f"{scratch}/in"
    os.makedirs(staged)
    folder, paths = split_table(sf001, table, f"{scratch}/all", 6)
    os.makedirs(f"{staged}/{table}.parquet")
    for p in paths[:3]:
        os.link(p, f"{staged}/{table}.parquet/{os.path.basename(p)}")
    out = f"{scratch}/out"
    run(spark, staged, out, max_files_per_trigger=1)
    for p in paths[3:]:
        os.link(p, f"{staged}/{table}.parquet/{os.path.basename(p)}")
    result = run(spark, staged, out, max_files_per_trigger=1)
    assert_same(result, duckdb_over(sf001), sql)
    again = run(spark, staged, out, max_files_per_trigger=1)
    assert_same(again, duckdb_over(sf001), sql)


@pytest.mark.parametrize("table,run,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_over_single_file_table(spark, odd_dir, scratch, table, run, sql):
    assert_same(run(spark, odd_dir, f"{scratch}/out"), duckdb_over(odd_dir), sql)


def test_power_state_keeps_meters_apart(spark, scratch):
    import pandas as pd

    # made-up readings: meter 2 runs months ahead of meter 1 and their rows interleave
    rows = []
    for i in range(180):
        rows.append((1, "1/1/2007", f"{i // 60:02d}:{i % 60:02d}:00", "1.0", "0.1", "240.0", "4.0", "0", "0", "0"))
        rows.append((2, "1/6/2007", f"{i // 60:02d}:{i % 60:02d}:00", "2.0", "0.1", "230.0", "8.0", "0", "0", "0"))
    rows.append(rows[0])
    cols = ["meter_id", "reading_date", "reading_time", "global_active_power", "global_reactive_power", "voltage",
            "global_intensity", "sub_metering_1", "sub_metering_2", "sub_metering_3"]
    os.makedirs(f"{scratch}/t")
    pd.DataFrame(rows, columns=cols).to_parquet(f"{scratch}/t/power_readings.parquet")
    got = {(r.meter_id, r.hour_start.hour): r.n_readings
           for r in power_stream.run_power_hourly_stream(spark, f"{scratch}/t", f"{scratch}/o").collect()}
    assert got == {(m, h): 60 for m in (1, 2) for h in range(3)}


DAILY_ENERGY_SQL = f"""
WITH d AS (SELECT DISTINCT ON (meter_id, reading_date, reading_time) meter_id,
                  try_strptime(reading_date || ' ' || reading_time, '%d/%m/%Y %H:%M:%S') AS at_,
                  {_NUM.replace('{c}', 'global_active_power')} AS ap
           FROM power_readings)
SELECT meter_id, CAST(at_ AS DATE) AS day, count(*) AS n_readings, sum(ap) / 60.0 AS energy_kwh
FROM d WHERE at_ IS NOT NULL GROUP BY 1, 2
"""


def test_daily_energy_stream(spark, odd_dir, scratch):
    assert_same(power_stream.run_power_daily_energy_stream(spark, odd_dir, f"{scratch}/out"), duckdb_over(odd_dir),
                DAILY_ENERGY_SQL)
