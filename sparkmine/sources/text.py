"""Readers for delimited text files: semicolon and comma CSV, multi-line CSV, "::" lines.

All columns load as nullable strings; typing is a separate, lenient step
(``functions.parse``), so a dirty cell never fails a read.
"""

from __future__ import annotations

import itertools
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text_columns(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def _read_csv(spark: SparkSession, path: str | list[str], columns: list[str] | None, **options) -> DataFrame:
    """CSV with a header as text columns; declared ``columns`` must be those that every file's header names."""
    if columns:
        options |= {"schema": _text_columns(columns), "enforceSchema": False}
    return spark.read.csv(path, header=True, inferSchema=False, **options)


def read_delimited(spark: SparkSession, path: str | list[str], sep: str = ",", columns: list[str] | None = None) -> DataFrame:
    """Header CSV with any one-character separator (";" or ","); all columns are strings."""
    return _read_csv(spark, path, columns, sep=sep)


def read_multiline_csv(spark: SparkSession, path: str | list[str], columns: list[str] | None = None, escape: str = "\\") -> DataFrame:
    """Header CSV whose quoted fields may span lines; with ``escape='"'`` a doubled quote is a literal quote.

    Multi-line records cannot be split inside a file, so each file is read by
    one task; a family of many files still reads in parallel.
    """
    return _read_csv(spark, path, columns, quote='"', escape=escape, multiLine=True)


def read_quoted_csv(spark: SparkSession, path: str | list[str], columns: list[str] | None = None) -> DataFrame:
    """Header CSV on single lines where a doubled quote ("") is a literal quote."""
    return _read_csv(spark, path, columns, quote='"', escape='"')


def read_multichar_delimited(spark: SparkSession, path: str | list[str], columns: list[str], sep: str = "::",
                             encoding: str = "UTF-8", malformed: str | None = None) -> DataFrame:
    """Headerless, unquoted lines split on a multi-character separator into nullable strings.

    Empty fields are NULL.  A line with another number of fields is kept whole in the column ``malformed``, with all
    fields NULL; without such a column its missing fields are NULL and extra ones dropped.
    """
    # the fields have a column of their own, else every use of one splits the line again
    lines = spark.read.option("encoding", encoding).text(path).select("value", F.split("value", re.escape(sep), -1).alias("_fields"))
    right = F.size("_fields") == len(columns)
    found = [F.nullif(F.get("_fields", F.lit(k)), F.lit("")) for k in range(len(columns))]
    if not malformed:
        return lines.select(*[f.alias(c) for f, c in zip(found, columns)])
    return lines.select(*[F.when(right, f).alias(c) for f, c in zip(found, columns)], F.when(~right, F.col("value")).alias(malformed))


def expand_template(template: str, **values: list) -> list[tuple[str, dict]]:
    """Every file name of a template such as "{platform}_{topic}.csv", with the values used.

    Format specs are honoured, so "{n:03d}.sgm" with n=[1, 2] names zero-padded shards.
    """
    names = list(values)
    out = []
    for combo in itertools.product(*(values[n] for n in names)):
        tags = dict(zip(names, combo))
        out.append((template.format(**tags), tags))
    return out


def read_file_family(spark: SparkSession, folder: str, template: str, reader=read_delimited, **values: list) -> DataFrame:
    """Read every file of a template from ``folder`` with one reader, tagging rows with the template values.

    Without ``values`` all files that fit the template are found by their names.
    The tags are recovered from each row's source file name, so the family is
    one scan over a path list rather than a union of per-file reads.
    """
    names = list(values) or re.findall(r"\{(\w+)", template)
    files = [name for name, _ in expand_template(template, **values)] if values else [re.sub(r"\{[^}]*\}", "*", template)]
    df = reader(spark, [f"{folder.rstrip('/')}/{name}" for name in files])
    pattern = "^" + re.sub(r"\\\{\w+(?::[^}]*)?\\\}", "(.+?)", re.escape(template)) + "$"
    return df.select("*", *[F.regexp_extract("_metadata.file_name", pattern, i + 1).alias(n) for i, n in enumerate(names)])
