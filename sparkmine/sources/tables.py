"""Declared schemas of the raw input tables and a reader that applies them.

Reading with a declared schema, rather than trusting whatever a file says,
keeps every job's input types fixed: a file with a drifted column type fails
at the scan instead of producing wrong numbers downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POPULARITY_SLICES = 144

SCHEMAS: dict[str, T.StructType] = {
    "ratings": _schema(("user_id", _L), ("movie_id", _L), ("rating", _S), ("ts", _L)),
    "raters": _schema(("user_id", _L), ("gender", _S), ("age", _I), ("occupation", _I), ("zipcode", _S)),
    "movies": _schema(("movie_id", _L), ("title", _S), ("genres", _S)),
    "power_readings": _schema(
        ("meter_id", _L), ("reading_date", _S), ("reading_time", _S),
        ("global_active_power", _S), ("global_reactive_power", _S), ("voltage", _S),
        ("global_intensity", _S), ("sub_metering_1", _S), ("sub_metering_2", _S),
        ("sub_metering_3", _S),
    ),
    "news": _schema(
        ("idlink", _L), ("title", _S), ("headline", _S), ("source", _S), ("topic", _S),
        ("publish_date", T.TimestampNTZType()), ("sentiment_title", _D), ("sentiment_headline", _D),
        ("facebook", _L), ("googleplus", _L), ("linkedin", _L),
    ),
    "articles": _schema(
        ("url", _S), ("title", _S), ("content", _S), ("author", _S), ("date", _S), ("postexcerpt", _S),
    ),
    "wire_files": _schema(
        ("path", _S), ("modified", T.TimestampNTZType()), ("length", _L), ("content", T.BinaryType()),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``, with its declared schema when it has one.

    The popularity table is the one wide table whose series columns are not
    fixed in number, so it is read with the schema its files carry.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
