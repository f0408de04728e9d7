"""Household power-meter analytics: typed readings, column profiles with
missing values filled or skipped, min-max scaling, correlations, daily
summaries and a data-quality report per meter.

Measures arrive as text; "?", "", "-" and any other text that is not a
decimal number is a missing value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.parse import as_number, day_month_year_time
from sparkmine.operators.aggregate import describe_columns
from sparkmine.operators.scaling import correlation_matrix, min_max_scale
from sparkmine.session import work_path
from sparkmine.sources.sinks import write_with_quarantine
from sparkmine.sources.tables import read_table

MAIN_MEASURES = ["global_active_power", "global_reactive_power", "voltage", "global_intensity"]
ALL_MEASURES = MAIN_MEASURES + ["sub_metering_1", "sub_metering_2", "sub_metering_3"]
READING_KEY = ["meter_id", "reading_date", "reading_time"]


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "power_readings")


def parse_measures(df: DataFrame, cols: list[str] = ALL_MEASURES, fill: float | None = None) -> DataFrame:
    """Measures as doubles: missing values NULL, or ``fill`` when given."""
    exprs = {c: as_number(c) if fill is None else F.coalesce(as_number(c), F.lit(float(fill))) for c in cols}
    return df.withColumns(exprs)


def split_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed readings and the quarantine of rows whose date or time does not parse."""
    missing = sum((F.when(as_number(c).isNull(), 1).otherwise(0) for c in ALL_MEASURES), F.lit(0))
    typed = readings.select(
        "*", day_month_year_time("reading_date", "reading_time").alias("reading_at"),
        missing.cast("int").alias("n_missing"),
    )
    good = parse_measures(typed.filter(F.col("reading_at").isNotNull())).select(
        "meter_id", "reading_at", *ALL_MEASURES, "n_missing"
    )
    bad = typed.filter(F.col("reading_at").isNull()).drop("reading_at", "n_missing").withColumn(
        "reason", F.lit("unreadable date or time")
    )
    return good, bad


def power_readings_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed meter readings: a timestamp, seven numeric measures (NULL when missing) and the missing count.

    Written as a table, with the rows whose date or time does not parse in a quarantine beside it.
    """
    return write_with_quarantine(*split_readings(_readings(spark, base_dir)), work_path(spark, "power_readings"))


def power_readings_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw meter readings whose date or time does not parse, with the reason they were set apart."""
    _, bad = split_readings(_readings(spark, base_dir))
    return bad


def power_column_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of the four main measures, missing values read as 0."""
    return describe_columns(parse_measures(_readings(spark, base_dir), MAIN_MEASURES, fill=0.0), MAIN_MEASURES)


def power_column_summary_skip_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same summary with missing values left out instead of filled."""
    return describe_columns(parse_measures(_readings(spark, base_dir), MAIN_MEASURES), MAIN_MEASURES)


def scaled_readings(readings: DataFrame, cols: list[str] = MAIN_MEASURES) -> DataFrame:
    filled = parse_measures(readings, cols, fill=0.0)
    return min_max_scale(filled, cols, keep=READING_KEY)


def power_minmax_scaled(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four main measures min-max scaled to [0, 1] over the whole table, missing values 0 first."""
    return scaled_readings(_readings(spark, base_dir))


def power_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of each ordered pair of the four main measures, over rows with both present."""
    return correlation_matrix(parse_measures(_readings(spark, base_dir), MAIN_MEASURES), MAIN_MEASURES)


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per (meter, date, time): repeated readings are exact copies, so any one stands for all."""
    return readings.dropDuplicates(READING_KEY)


def power_daily_by_meter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meter and calendar day: readings present and missing, active power mean and peak, mean voltage, energy."""
    r = parse_measures(distinct_readings(_readings(spark, base_dir)), ["global_active_power", "voltage"])
    r = r.withColumn("day", F.try_to_date(F.col("reading_date"), "d/M/yyyy")).filter(F.col("day").isNotNull())
    return r.groupBy("meter_id", "day").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(F.col("global_active_power").isNull(), 1)).alias("n_missing"),
        F.avg("global_active_power").alias("avg_active_power"),
        F.max("global_active_power").alias("max_active_power"),
        F.avg("voltage").alias("avg_voltage"),
        (F.sum("global_active_power") / F.lit(60.0)).alias("energy_kwh"),
    )


def power_quality_by_meter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meter: rows, repeated rows, outage and partly bad readings, time covered and minutes without a reading."""
    raw = _readings(spark, base_dir)
    rows = raw.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_rows"))
    missing = sum((F.when(as_number(c).isNull(), 1).otherwise(0) for c in ALL_MEASURES), F.lit(0))
    distinct = distinct_readings(raw).select(
        "meter_id", missing.alias("_miss"),
        day_month_year_time("reading_date", "reading_time").alias("_at"),
    )
    per_meter = distinct.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("_n_distinct"),
        F.count(F.when(F.col("_miss") == len(ALL_MEASURES), 1)).alias("n_outage"),
        F.count(F.when((F.col("_miss") >= 1) & (F.col("_miss") < len(ALL_MEASURES)), 1)).alias("n_partial"),
        F.min("_at").alias("first_at"),
        F.max("_at").alias("last_at"),
        F.count_distinct(F.date_trunc("minute", "_at")).alias("_n_minutes"),
    )
    minute = lambda at: F.unix_seconds(F.date_trunc("minute", at)) / 60
    span = minute("last_at") - minute("first_at")
    return rows.join(per_meter, "meter_id").select(
        "meter_id", "n_rows", (F.col("n_rows") - F.col("_n_distinct")).alias("n_repeated"),
        "n_outage", "n_partial", "first_at", "last_at",
        (span.cast("long") + 1 - F.col("_n_minutes")).alias("n_gap_minutes"),
    )


# ---------------------------------------------------------------- results stated in SQL

_NUM = "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim({c}) AS DOUBLE) END"


def _num(c: str) -> str:
    return _NUM.replace("{c}", c)


_AT = "try_strptime(reading_date || ' ' || reading_time, '%d/%m/%Y %H:%M:%S')"


def _summary_sql(fill: bool) -> str:
    parts = []
    for c in MAIN_MEASURES:
        v = f"coalesce({_num(c)}, 0)" if fill else _num(c)
        parts.append(
            f"SELECT '{c}' AS \"column\", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, "
            f"min(v) AS min, max(v) AS max FROM (SELECT {v} AS v FROM power_readings)"
        )
    return "\nUNION ALL\n".join(parts)


POWER_COLUMN_SUMMARY_SQL = _summary_sql(True)
POWER_COLUMN_SUMMARY_SKIP_MISSING_SQL = _summary_sql(False)

POWER_READINGS_TYPED_SQL = (
    f"SELECT meter_id, {_AT} AS reading_at, "
    + ", ".join(f"{_num(c)} AS {c}" for c in ALL_MEASURES)
    + ", CAST(" + " + ".join(f"CASE WHEN {_num(c)} IS NULL THEN 1 ELSE 0 END" for c in ALL_MEASURES)
    + f" AS INTEGER) AS n_missing FROM power_readings WHERE {_AT} IS NOT NULL"
)

POWER_MINMAX_SCALED_SQL = (
    "WITH f AS (SELECT meter_id, reading_date, reading_time, "
    + ", ".join(f"coalesce({_num(c)}, 0) AS {c}" for c in MAIN_MEASURES)
    + " FROM power_readings), r AS (SELECT "
    + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in MAIN_MEASURES)
    + " FROM f) SELECT meter_id, reading_date, reading_time, "
    + ", ".join(
        f"CASE WHEN hi_{c} = lo_{c} THEN 0.5 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS scaled_{c}"
        for c in MAIN_MEASURES
    )
    + " FROM f, r"
)


def _corr_sql() -> str:
    parts = []
    for a in MAIN_MEASURES:
        for b in MAIN_MEASURES:
            diag = "1.0" if a == b else "covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y))"
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
                f"CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN {diag} END AS pearson, "
                f"count(*) AS n_rows FROM (SELECT {_num(a)} AS x, {_num(b)} AS y FROM power_readings) "
                f"WHERE x IS NOT NULL AND y IS NOT NULL"
            )
    return "\nUNION ALL\n".join(parts)


POWER_CORRELATION_MATRIX_SQL = _corr_sql()

POWER_DAILY_BY_METER_SQL = f"""
WITH d AS (SELECT DISTINCT ON (meter_id, reading_date, reading_time) * FROM power_readings),
t AS (SELECT meter_id, CAST(try_strptime(reading_date, '%d/%m/%Y') AS DATE) AS day,
             {_num('global_active_power')} AS ap, {_num('voltage')} AS v FROM d)
SELECT meter_id, day, count(*) AS n_readings, count(*) FILTER (WHERE ap IS NULL) AS n_missing,
       avg(ap) AS avg_active_power, max(ap) AS max_active_power, avg(v) AS avg_voltage, sum(ap) / 60.0 AS energy_kwh
FROM t WHERE day IS NOT NULL GROUP BY meter_id, day
"""

_MISSING = " + ".join(f"CASE WHEN {_num(c)} IS NULL THEN 1 ELSE 0 END" for c in ALL_MEASURES)

POWER_QUALITY_BY_METER_SQL = f"""
WITH d AS (SELECT DISTINCT ON (meter_id, reading_date, reading_time) *, {_MISSING} AS miss, {_AT} AS read_at FROM power_readings),
n AS (SELECT meter_id, count(*) AS n_rows FROM power_readings GROUP BY meter_id),
q AS (SELECT meter_id, count(*) AS nd, count(*) FILTER (WHERE miss = 7) AS n_outage,
             count(*) FILTER (WHERE miss BETWEEN 1 AND 6) AS n_partial, min(read_at) AS first_at, max(read_at) AS last_at,
             count(DISTINCT date_trunc('minute', read_at)) AS nm
      FROM d GROUP BY meter_id)
SELECT n.meter_id, n_rows, n_rows - nd AS n_repeated, n_outage, n_partial, first_at, last_at,
       date_diff('minute', first_at, last_at) + 1 - nm AS n_gap_minutes
FROM n JOIN q ON n.meter_id = q.meter_id
"""
