"""Hourly meter averages and daily energy from readings arriving as a stream, some late and some repeated.

Meters report over different stretches of time and their rows interleave
in the stream, so a watermark over all meters would throw away a slower
meter's rows as late.  No watermark is set: the state of a meter's hour is the
set of its readings, 60 at one a minute, in which repeated readings vanish and to
which a late reading can always be added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.parse import as_number, day_month_year_time
from sparkmine.session import work_path
from sparkmine.sources.tables import SCHEMAS
from sparkmine.sources.change_log import newest_rows
from sparkmine.streaming.common import log_changes, read_table_stream, run_until_caught_up

HOURS_SCHEMA = (
    "meter_id long, hour_start timestamp, n_readings long, avg_active_power double, avg_voltage double, "
    "energy_kwh double"
)


def _present(readings: Column, measure: str) -> Column:
    return F.filter(F.transform(readings, lambda r: r[measure]), lambda v: v.isNotNull())


def _total(values: Column) -> Column:
    """The sum of an array, NULL if it is empty."""
    return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda a, v: a + v))


def hourly_readings(stream: DataFrame) -> DataFrame:
    """Per meter and clock hour: distinct readings, mean active power and voltage, and energy."""
    at = day_month_year_time("reading_date", "reading_time").alias("at")
    reading = F.struct(at, as_number("global_active_power").alias("power"), as_number("voltage").alias("voltage"))
    readings = stream.select("meter_id", reading.alias("reading")).filter(F.col("reading.at").isNotNull())
    hours = readings.groupBy("meter_id", F.date_trunc("hour", "reading.at").alias("hour_start")).agg(
        F.array_sort(F.collect_set("reading")).alias("all")
    )
    first_of_its_time = lambda r, k: (k == 0) | (F.get("all", k - 1)["at"] != r["at"])
    hours = hours.select("meter_id", "hour_start", F.filter("all", first_of_its_time).alias("readings"))
    power, voltage = _present(F.col("readings"), "power"), _present(F.col("readings"), "voltage")
    return hours.select(
        "meter_id", "hour_start", F.size("readings").cast("long").alias("n_readings"),
        (_total(power) / F.size(power)).alias("avg_active_power"), (_total(voltage) / F.size(voltage)).alias("avg_voltage"),
        (_total(power) / 60).alias("energy_kwh"),
    )


def _run_meter_hours(spark: SparkSession, base_dir: str, out_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    stream = read_table_stream(spark, base_dir, "power_readings", SCHEMAS["power_readings"], max_files_per_trigger)
    table = f"{out_dir}/meter_hours"
    run_until_caught_up(log_changes(hourly_readings(stream), table, f"{out_dir}/_checkpoint"))
    return newest_rows(spark, table, ["meter_id", "hour_start"], HOURS_SCHEMA)


def run_power_hourly_stream(spark: SparkSession, base_dir: str, out_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    return _run_meter_hours(spark, base_dir, out_dir, max_files_per_trigger).drop("energy_kwh")


def power_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly averages per meter from readings read as a stream, late rows kept and repeats dropped."""
    return run_power_hourly_stream(spark, base_dir, work_path(spark, "power_hourly_stream"))


def run_power_daily_energy_stream(spark: SparkSession, base_dir: str, out_dir: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    hours = _run_meter_hours(spark, base_dir, out_dir, max_files_per_trigger)
    return hours.groupBy("meter_id", F.to_date("hour_start").alias("day")).agg(
        F.sum("n_readings").alias("n_readings"), F.sum("energy_kwh").alias("energy_kwh")
    )


def power_daily_energy_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily energy per meter (kWh from one-minute active power) maintained from the readings stream.

    A day without a single value of active power has NULL energy.
    """
    return run_power_daily_energy_stream(spark, base_dir, work_path(spark, "power_daily_energy_stream"))
